from contextlib import ExitStack

import pytest

from scoreloom.session import temporary_settings

SETTING = "spark.scoreloom.example"


@pytest.mark.parametrize("original", [None, "own", "first"])
@pytest.mark.parametrize("later", ["first", "second"])
def test_out_of_order_exit_preserves_active_job_settings(
    spark, configure, original, later
):
    if original:
        configure(SETTING, original)
    with ExitStack() as first_job:
        first_job.enter_context(temporary_settings(spark, {SETTING: "first"}))
        with temporary_settings(spark, {SETTING: later}):
            first_job.close()
            assert spark.conf.get(SETTING, None) == later
    assert spark.conf.get(SETTING, None) == original


def test_nested_settings_are_restored_in_order_after_exception(spark):
    with temporary_settings(spark, {SETTING: "a"}), temporary_settings(
        spark, {SETTING: "b"}
    ):
        with pytest.raises(KeyError), temporary_settings(spark, {SETTING: "a"}):
            raise KeyError
        assert spark.conf.get(SETTING) == "b"
    assert spark.conf.get(SETTING, None) is None
