"""Written tables and the folders they leave."""

import pytest

from tillsight.session import path_exists, write_result, write_table


def folder(df):
    return df.inputFiles()[0].rpartition("/")[0]


def test_a_written_result_outlives_the_tables_it_was_made_of(spark):
    before, made = write_table(spark.range(3), "before"), []

    def inner():
        made.append(write_table(spark.range(5), "step"))
        return made[-1].filter("id > 2")

    def outer():
        made.append(write_result(spark, inner, "inner"))
        places.extend(map(folder, made))
        assert [path_exists(spark, place) for place in places] == [False, True]
        return made[-1]

    places = []
    result = write_result(spark, outer, "outer")
    assert sorted(row.id for row in result.collect()) == [3, 4]
    assert not any(path_exists(spark, place) for place in places) and before.count() == 3


def test_a_failed_job_leaves_no_steps(spark):
    places = []

    def build():
        places.append(folder(write_table(spark.range(5), "step")))
        raise ValueError("made up for the test")

    with pytest.raises(ValueError):
        write_result(spark, build, "never")
    assert not path_exists(spark, places[0])
