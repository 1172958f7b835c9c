"""Fault injection helpers that simulate a node failure at a given point in a job."""

from contextlib import contextmanager
from itertools import count
from unittest import mock

import pytest
from pyspark import TaskContext


@contextmanager
def stopping_at(owner, method, call_no=1, after=False):
    """Inject a failure before or after call `call_no` of `method` and expect the block to raise."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call_no:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("simulated stop")

    with mock.patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield


def fail_first_task_attempt(df):
    """Pass rows through unchanged, failing each task at the end of its first attempt."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("simulated loss of a task")

    return df.mapInArrow(yield_then_fail, df.schema)
