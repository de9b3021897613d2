"""Structured Streaming jobs.

Edits and duplicates can arrive arbitrarily late, so no job uses a watermark and late data is never
dropped. Results do not depend on micro-batch boundaries or restarts.
"""
