"""User-facing job output, such as published schemas or model evaluation metrics."""

import logging
import sys

log = logging.getLogger(__name__)
log.setLevel(logging.INFO)


def report(message: str) -> None:
    """Log ``message``, or print it to stderr if logging is not configured. Raise this logger's level to suppress it."""
    if log.hasHandlers():
        log.info("%s", message)
    elif log.isEnabledFor(logging.INFO):
        print(message, file=sys.stderr)
