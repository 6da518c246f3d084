"""Progress events that long-running jobs pass to their ``on_step`` callback, in execution order.

An exception raised by the callback aborts the job at that step.
"""

import logging

CHECKSUMS_VERIFIED = "checksums verified"
ARCHIVES_READ = "archives read"
ARTISTS_EXTRACTED = "artists extracted"
EXTRACTION_REUSED = "finished extraction reused"
CATALOGUE_REUSED = "finished catalogue reused"
CATALOGUE_BUILT = "catalogue built"
GATE_PASSED = "gate passed"
FILES_WRITTEN = "delivery files written"
PUBLISHED = "manifest written"

logger = logging.getLogger("spanline")


def log_step(step: str) -> None:
    """Log a progress event. This is the default ``on_step`` callback."""
    logger.info(step)
