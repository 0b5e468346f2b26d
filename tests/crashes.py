"""Fault injection that simulates a cluster failure at a chosen point in a job."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from sunledger.files import Location
from sunledger.sources.tables import COMMIT_MARKER


@contextmanager
def crash_before_commit_of(table: str):
    """Fail the job after it writes the table's data files but before it commits them."""
    original_publish = Location.publish_text

    def publish_or_crash(location, text):
        if f"/{table}/" in location.path and location.path.endswith(COMMIT_MARKER):
            raise OSError("simulated crash")
        original_publish(location, text)

    with patch.object(Location, "publish_text", publish_or_crash):
        with pytest.raises(Exception, match="simulated crash"):
            yield
