from __future__ import annotations

import subprocess
import sys
from unittest import mock

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer

_ISOLATED_UNPICKLE_SCRIPT = """
import pickle, sys
sys.modules["driftline"] = None
while sys.stdin.buffer.peek(1):
    pickle.load(sys.stdin.buffer)
"""


@pytest.fixture(autouse=True, scope="module")
def executors_lack_the_library():
    """Check that every closure a test module sends to executors can be unpickled without driftline installed."""
    payloads = []
    original_dumps = CloudPickleSerializer.dumps

    def recording_dumps(serializer: CloudPickleSerializer, value: object) -> bytes:
        pickled = original_dumps(serializer, value)
        # Large closures are pickled normally and then again as a broadcast handle, so skip the handle.
        if not isinstance(value, Broadcast):
            payloads.append(pickled)
        return pickled

    with mock.patch.object(CloudPickleSerializer, "dumps", recording_dumps):
        yield
    result = subprocess.run(
        [sys.executable, "-c", _ISOLATED_UNPICKLE_SCRIPT],
        input=b"".join(payloads),
        capture_output=True,
    )
    assert not result.returncode, result.stderr.decode()
