"""Structured Streaming jobs that update tables as files, rows and notifications arrive.

Corrections can arrive months later and late data must never be dropped, so these jobs use no watermark.
State with one entry per day or per account is kept in Spark's state store. State that grows with every
event is stored in the lake instead, where each batch reads only the affected days.
"""
