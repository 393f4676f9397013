"""Operators for preparing training corpora: filtering, scoring, de-duplication, mixing and packing."""
