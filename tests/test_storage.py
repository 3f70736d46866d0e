"""Tests that intermediate results are written to storage shared by all executors."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from daybook.storage import (
    SHARED_FOLDER_SETTING,
    Folder,
    checkpoint,
    new_scratch_path,
    get_shared_dir,
)


def test_checkpoints_and_scratch_paths_use_shared_dir(spark):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    df = checkpoint(spark.range(3))
    assert set(shared_dir.glob("*/rdd-*")) - existing_checkpoints and df.count() == 3
    assert (
        str(shared_dir)
        in new_scratch_path(spark, "trial")
        != new_scratch_path(spark, "trial")
    )


def test_cluster_requires_shared_dir():
    spark = Mock(conf={}, **{"sparkContext.master": "yarn"})
    spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_dir(spark)


def test_folder_handles_special_characters_and_skips_hidden_files(spark, tmp_path):
    folder = Folder(spark, f"{tmp_path}/a, b/")
    assert folder.names() == []
    for name in ("x,y", "z}", "_hidden"):
        folder.write(name, f"é {name}")
    assert sorted(folder.names()) == ["x,y", "z}"]
    assert folder.read("z}") == "é z}"
