"""Structured Streaming versions of the lakehouse jobs.

Results can be corrected and resent weeks late, and none may be dropped, so no job uses a
watermark. State is kept either in a streaming aggregation, which tolerates hot keys by partially
aggregating before the shuffle, or in the table that the job already writes.
"""
