"""Structured Streaming jobs that update tables as sales, corrections and forecasts arrive.

Sales can arrive months late and must never be dropped, so no job uses a watermark. State that
grows with sales volume is stored in date-partitioned tables, and each batch reads only the affected
partitions. Spark's state store holds only the weekly totals, one row per week and SKU.
"""
