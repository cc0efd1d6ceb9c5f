"""Where jobs write: the session's checkpoint folder, never a guessed one on a cluster."""

from contractlens.session import ensure_checkpoint_dir, scratch_path


def test_checkpoint_folder_comes_from_the_session(spark):
    folder = ensure_checkpoint_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir()
    first, second = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert first != second and first.startswith(folder.rstrip("/")) and second.startswith(folder.rstrip("/"))


class _Context:
    master = "yarn"

    def getCheckpointDir(self):
        return None

    def getConf(self):
        return {}


class _Session:
    sparkContext = _Context()


def test_cluster_without_checkpoint_folder_is_an_error():
    try:
        ensure_checkpoint_dir(_Session())
    except RuntimeError as err:
        assert "spark.checkpoint.dir" in str(err)
    else:
        raise AssertionError("expected an error")
