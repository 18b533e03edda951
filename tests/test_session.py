"""Which failures mean that a folder does not exist."""

from __future__ import annotations

import pytest

from cohortflow.session import path_exists


def test_only_a_missing_path_does_not_exist(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    assert path_exists(spark, str(tmp_path / "empty"))
    assert not path_exists(spark, str(tmp_path / "none")) and not path_exists(spark, f"{tmp_path}/none*/x.*")
    with pytest.raises(Exception, match="(?i)nosuchstore"):
        path_exists(spark, "nosuchstore://host/folder")
