"""tidepool: Spark-native jobs that turn raw feeds into clean tables, reports and alerts.

The library covers four kinds of data work, each as plain DataFrame and
Structured Streaming transforms built from native Spark expressions:

* social-post statistics (``tidepool.plans.posts``),
* news-feed item extraction from XML lines (``tidepool.plans.feeds``),
* product-catalogue normalisation over differently formatted supplier feeds
  (``tidepool.plans.catalog``),
* burst alerts on out-of-band sensor readings (``tidepool.plans.sensors``),

with streaming variants in ``tidepool.streaming``.
"""

__version__ = "0.1.0"
