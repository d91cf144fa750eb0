"""Structured Streaming jobs that process arrival files as they land.

Records can arrive months late and must still be counted, so no job uses a watermark. State that is bounded by the
code lists is kept in Spark's state store or in the result table itself. State that grows with data volume is kept
in Parquet logs that each micro-batch joins against, which need no executor memory and survive executor loss.
"""
