"""Structured Streaming jobs that incrementally update stored tables as files arrive.

By default a job processes all available input, stops, and returns its table; rerunning it at the same
location resumes where it left off. Set `every` to a trigger interval, such as '1 minute', to keep it running.

No job sets a watermark. Hospital records can arrive months late and must still be applied, so
results do not depend on micro-batch boundaries or arrival order.
"""
