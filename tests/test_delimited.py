"""Delimited text files, written here by hand, as tables."""

from __future__ import annotations

import datetime as dt

from placetrends.plans.standardize import standardize_text_files
from placetrends.sources.delimited import read_delimited


def write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    return path


def test_plain_files_keep_every_character(spark, scratch):
    path = write(f"{scratch}/states", 'state_name|state_fips|state_code|state_ns\n "Oak"|01|OA|\\N\nA\rB|02||\\\\N\nC\\|03|CC\n')
    rows = [tuple(r) for r in read_delimited(spark, path, "states").collect()]
    assert rows == [("01", "OA", ' "Oak"', None), ("02", "", "A\rB", "\\N"), ("03", "CC", "C\\", None)]


def test_quoted_files_tell_null_from_empty_and_keep_line_breaks(spark, scratch):
    names = ("assignment_id,hit_id,worker_id,accept_time,submit_time,input_location,input_display_string,"
             "input_time_zone,input_user_count,answer_category,answer_geonameid,answer_comment")
    path = write(f"{scratch}/votes.csv", f'{names}\na,h,w,2026-02-10 01:02:03.000004,,"x, y","",,7,city, 12,"say ""hi""\nand\r\nbye\\"\nb,h,w,,,z,q,"NULL",x,"","n/a",\n')
    first, second = read_delimited(spark, path, "votes").collect()
    assert (first.accept_time, first.submit_time) == (dt.datetime(2026, 2, 10, 1, 2, 3, 4), None)
    assert (first.input_location, first.input_display_string, first.input_time_zone, first.input_user_count) == ("x, y", "", None, 7)
    assert (first.answer_geonameid, first.answer_comment) == (" 12", 'say "hi"\nand\r\nbye\\')
    assert (second.input_time_zone, second.input_user_count, second.answer_category, second.answer_comment) == ("NULL", None, "", None)


def test_empty_files_are_empty_tables(spark, scratch):
    for table in ("posts", "states"):
        assert read_delimited(spark, write(f"{scratch}/{table}", ""), table).collect() == []


def test_standardisation_of_text_files(spark, scratch):
    post = lambda i, user, location: "\t".join([
        "name", str(i), "Tue Feb 10 03:04:05 +0000 2026", "text", str(user), *["\\N"] * 4, "1", "1", "1", location, "en", "Pacific Time (US & Canada)", *["\\N"] * 6])
    place = lambda i, name, people: "\t".join([
        str(i), name, name, "", "1.5", "2.5", "P", "PPL", "US", "\\N", "OA", "007", "\\N", "\\N", str(people), "1", "1", "\\N", "2020-01-01"])
    votes = "input_location,answer_category,answer_geonameid,assignment_id,hit_id,worker_id,accept_time,submit_time,input_display_string,input_time_zone,input_user_count,answer_comment\n"
    paths = {
        "posts": "\n".join([post(1, 1, "Elm, OA"), post(2, 2, "elm, oa"), post(3, 3, "the elms"), post(4, 4, "Oakland state"), post(5, 4, "\\N")]),
        "places": "\n".join([place(10, "Elm", 50), place(11, "Ash", 60)]),
        "states": "state_fips|state_code|state_name|state_ns\n01|OA|Oakland State|1",
        "countries": "country\tiso\tiso3\tiso_numeric\tfips\tcapital\tarea_sq_km\tpopulation\tcontinent\ttld\tcurrency_code\tcurrency_name\tphone"
                     "\tpostal_code_format\tpostal_code_regex\tlanguages\tgeonameid\tneighbours\tequivalent_fips_code\nNowhere" + "\t" * 18,
        "votes": votes + '"the elms",city,11,a,h,w,,,,,1,"line\nbreak"\n',
        "overrides": "location,geonameid\n",
        "county_fixes": "geonameid,fips\n11,01099\n",
    }
    files = {name: write(f"{scratch}/{name}", text + "\n") for name, text in paths.items()}
    mapping = standardize_text_files(spark, f"{scratch}/out", **files)
    rows = sorted((r.location, r.user_count, r.geonameid, r.fips) for r in mapping.collect())
    assert rows == [("elm, oa", 2, 10, "01007"), ("the elms", 1, 11, "01099")]
    assert sorted(r.value for r in spark.read.text(f"{scratch}/out/county_counts").collect()) == ["01007\t2", "01099\t1"]
