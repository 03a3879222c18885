import pytest

from tapline.operators.removal import without_mentions, without_users
from tapline.plans import removal as jobs
from tests.conftest import assert_same_rows, duck, sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_match_reference_sql_and_nothing_is_left(spark, new_folder, folder):
    data = sf_dir(folder)
    assert_same_rows(jobs.user_data_removal(spark, data, out=new_folder), duck(data, jobs.USER_DATA_REMOVAL_SQL))
    again = jobs.user_data_removal(spark, new_folder)
    assert {r.rows_removed for r in again.collect()} == {0}


def test_ids_with_white_space_nulls_and_repeats(spark):
    users = spark.createDataFrame([("12",), ("7",), ("7",)], "user_id string")
    rows = spark.createDataFrame([(" 12",), ("12　\n",), ("1 2",), ("112",), (None,), ("3",), ("3",), ("7",)], "user_id string")
    assert sorted(str(r.user_id) for r in without_users(rows, users).collect()) == ["1 2", "112", "3", "3", "None"]
    assert without_users(rows, users.limit(0)).count() == 8


def test_lines_that_name_a_user(spark):
    users = spark.createDataFrame([("12",)], "user_id string")
    kept = ["112", "120,x", "", "a1b2", None, "{}", "{}"]
    lines = spark.createDataFrame([(t,) for t in [*kept, '{"user_id": 12', "x12y", "5,12", "12"]], "line string")
    assert sorted(str(r.line) for r in without_mentions(lines, users).collect()) == sorted(map(str, kept))
    with pytest.raises(ValueError):
        without_mentions(lines, spark.createDataFrame([("x1",)], "user_id string"))
