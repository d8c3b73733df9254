import os

from riverbed.schemas import flat_schema
from riverbed.sources.csv_text import scan_csv_folder
from riverbed.sources.files import register_json_table, scan_json, text_lines


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_json_files_at_two_depths_any_key_case(spark, scratch):
    # Made-up customer records spelled with different key case in each file.
    write(f"{scratch}/json/a.json", '{"Email": "a@x", "ShareWithResearchAsOfDate": 5}\n\n')
    write(f"{scratch}/json/deep/er/b.json", '{"email": "b@x", "sharewithresearchasofdate": "7"}\n')
    schema = flat_schema("email string, sharewithresearchasofdate bigint")
    df = register_json_table(spark, "customer_landing_files", schema, f"{scratch}/json")
    assert sorted(map(tuple, df.collect())) == [("a@x", 5), ("b@x", 7)]
    assert spark.table("customer_landing_files").count() == 2
    assert text_lines(spark, f"{scratch}/json").count() == 3


def test_plain_json_scan_reads_nested_folders(spark, scratch):
    # Made-up readings with one key spelling; the plain reader infers the schema from the data.
    write(f"{scratch}/plain/a.json", '{"user": "a@x", "timeStamp": 1}\n')
    write(f"{scratch}/plain/x/y/b.json", '{"user": "b@x", "timeStamp": 2}\n')
    df = scan_json(spark, f"{scratch}/plain")
    assert sorted(map(tuple, df.select("user", "timeStamp").collect())) == [("a@x", 1), ("b@x", 2)]


def test_csv_files_at_two_depths(spark, scratch):
    # Made-up event rows; the second file's record spans two lines inside quotes.
    write(f"{scratch}/csv/x.csv", 'a,b\n1,"two, three"\n')
    write(f"{scratch}/csv/2025/11/y.csv", 'a,b\n"line\nbreak", 4 \n')
    rows = sorted(map(tuple, scan_csv_folder(spark, f"{scratch}/csv", ["a", "b"]).collect()))
    assert rows == [("1", "two, three"), ("line\nbreak", " 4 ")]
