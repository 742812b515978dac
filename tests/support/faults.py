"""Fault injection for simulating job failures around commits and other publish steps."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from presslake.sources.files import HadoopPath
from presslake.streaming import runner


@contextmanager
def stopped(
    when: str, publishing: str = "_commits/", after_others: int = 0
) -> Iterator[None]:
    """Inject a failure just "before" or "after" a publish and assert that the block raises it.

    Only targets whose URI contains ``publishing`` (commits by default) are affected. The first
    ``after_others`` matching calls succeed.
    """
    original_publish = HadoopPath.publish_as
    call_counter = count()

    def publish_with_fault(staging_path: HadoopPath, target: HadoopPath) -> bool:
        if publishing not in target.uri or next(call_counter) < after_others:
            return original_publish(staging_path, target)
        if when == "after":
            original_publish(staging_path, target)
        raise OSError("made-up outage")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        patch.setattr(HadoopPath, "publish_as", publish_with_fault)
        patch.setattr(runner, "WRITE_ATTEMPTS", 1)
        yield
