"""Streaming jobs that incrementally update tables as record files and notices arrive.

Each job takes a stream from `inbox`, the location of the static tables and an output folder,
processes all available input, and returns the stored result. Rerunning with the same folder resumes
from the checkpoint. With `poll_seconds`, the job runs continuously instead.

No job uses a watermark. Supplements can arrive years late and must still be counted, so state must
never expire.
"""
