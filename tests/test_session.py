"""Where jobs keep intermediate results."""

from types import SimpleNamespace

import pytest

from marketlens.session import checkpoint_dir


def test_a_cluster_needs_a_shared_folder():
    # A stand-in for a session on a cluster without the setting.
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: default), sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(session)
