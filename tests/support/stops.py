"""Fault injection helpers for simulating a job crash at a specific point."""

from contextlib import contextmanager

import pytest

from scanroom.sinks.output import Draft


def stop(*_, **__):
    raise OSError("stopped")


@contextmanager
def stopping_at(owner, name, replacement=stop):
    """Patch a function to fail and assert that the block raises the injected error."""
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(owner, name, replacement)
        yield


def crash_around_publish(job_name, is_after):
    """Simulate a crash immediately before or after the given job publishes."""

    def publish_or_crash(draft, original_publish=Draft.publish):
        if not draft.base.output.path.endswith(f"/{job_name}"):
            return original_publish(draft)
        return stop(is_after and original_publish(draft))

    return stopping_at(Draft, "publish", publish_or_crash)
