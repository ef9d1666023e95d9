"""Digits and dates followed by a line break are malformed; a cluster needs a shared folder."""

from types import SimpleNamespace

import pytest

from ordersmith import workspace


def test_cluster_without_shared_folder_is_refused():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.new_folder(session, "x")
