"""Tests that work folders are under the shared checkpoint directory and cleanup preserves existing data."""

import pytest
from pyspark.errors import AnalysisException

from cellmeter.folders import Folder, Workspace, new_work_folder


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = Folder(spark, spark.conf.get("spark.checkpoint.dir"))
    first, second = (Folder(spark, new_work_folder(spark, "test")) for _ in range(2))
    assert first != second
    assert checkpoint_dir.contains(first) and not first.exists()


@pytest.mark.parametrize(
    ("other", "inside"),
    [
        ("/data/usage/", True),
        ("file:///data/usage/old", True),
        ("/data/x/../usage/old", True),
        ("/data/usage2", False),
    ],
)
def test_contains_normalizes_paths(spark, other, inside):
    assert Folder(spark, "/data/usage").contains(Folder(spark, other)) is inside


def test_workspace_deletes_only_its_own_output(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    workspace = Workspace(Folder(spark, str(tmp_path)))
    with pytest.raises(AnalysisException, match="already exists"):
        workspace.save(spark.range(1), "theirs")
    for name in ("older", "newer"):
        workspace.save(spark.range(1), name)

    workspace.discard_all_but(1)
    assert workspace.folder.names() == ["newer", "theirs"]
