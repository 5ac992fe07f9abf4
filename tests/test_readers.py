"""Readers against small files written by the tests themselves, odd rows included."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tessera.sources import readers


def _write(path, data: bytes):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(data)
    return str(path.parent)


def test_ratings_tsv_fixed_schema(spark, tmp_path):
    folder = _write(tmp_path / "r" / "u.data", b"1\t10\t5\t100\n2\t11\t\t200\n3\tx\t4\t300\textra\n\t12\t3\t\n")
    rows = sorted(readers.read_ratings(spark, folder).collect(), key=lambda r: str(r.rated_at))
    df = readers.read_ratings(spark, folder)
    assert df.schema == readers.RATINGS_SCHEMA
    assert sorted(map(tuple, rows), key=str) == sorted(
        [(1, 10, 5, 100), (2, 11, None, 200), (3, None, 4, 300), (None, 12, 3, None)], key=str)


def test_catalog_latin1_first_two_fields(spark, tmp_path):
    text = "1|Café (1990)|01-Jan-1990|x\n2| padded title |y\n3||z\n4|Quote \"here\"|w\n"
    folder = _write(tmp_path / "c" / "u.item", text.encode("iso-8859-1"))
    rows = sorted(tuple(r) for r in readers.read_catalog(spark, folder).collect())
    assert rows == [(1, "Café (1990)"), (2, " padded title "), (3, None), (4, 'Quote "here"')]


def test_node_names_quoted(spark, tmp_path):
    text = '1 "A B/C, D"\n2 NO QUOTES\n3 "TRAIL "\n4 \n5 ""\n'
    folder = _write(tmp_path / "n" / "names.txt", text.encode("utf-8"))
    rows = sorted(tuple(r) for r in readers.read_node_names(spark, folder).collect())
    assert rows == [(1, "A B/C, D"), (2, "NO"), (3, "TRAIL "), (4, None), (5, None)]


def test_people_header_inference_and_table_input(spark, tmp_path):
    folder = _write(tmp_path / "p" / "people.csv", b"person_id,name,age,friends\n1,Ann,30,12\n2,,,\n")
    df = readers.read_people(spark, folder)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "string", "int", "int"]
    assert sorted(tuple(r) for r in df.collect()) == [(1, "Ann", 30, 12), (2, None, None, None)]
    given = spark.createDataFrame([(1, 2)], "age int, friends int")
    assert readers.read_people(spark, folder, people=given) is given
    with pytest.raises(ValueError):
        readers.read_people(spark)


def test_weather_bad_fields_become_null(spark, tmp_path):
    folder = _write(tmp_path / "w" / "1800.csv",
                    b"st1,20200101,TMIN,-148\nst2,notadate,TMAX,1.5,extra\nst3,20200102,PRCP,-9999\n")
    rows = sorted(tuple(r) for r in readers.read_weather(spark, folder).collect())
    assert rows == [("st1", 20200101, "TMIN", -148.0), ("st2", None, "TMAX", 1.5),
                    ("st3", 20200102, "PRCP", -9999.0)]


def test_purchases_exact_amounts(spark, tmp_path):
    folder = _write(tmp_path / "o" / "orders.csv", b"1,5,473274.17\n1,6,-0.01\n2,7,\n")
    df = readers.read_purchases(spark, folder)
    assert df.schema == readers.PURCHASES_SCHEMA
    assert sorted(tuple(r) for r in df.collect()) == [
        (1, 5, Decimal("473274.17")), (1, 6, Decimal("-0.01")), (2, 7, None)]


def test_text_lines_keep_blanks(spark, tmp_path):
    folder = _write(tmp_path / "t" / "book.txt", "  lead\n\nnaïve café\ntrail  \n".encode("utf-8"))
    assert sorted(r.value for r in readers.read_text_lines(spark, folder).collect()) == sorted(
        ["  lead", "", "naïve café", "trail  "])


def test_configured_popular_items_job_from_files(spark, tmp_path):
    import json

    from tessera.plans.ratings import run_popular_items

    ratings_dir = _write(tmp_path / "ml" / "u.data", b"8\t40\t2\t7\n8\t40\t1\t9\n8\t41\t5\t7\n9\t40\t3\t8\n")
    catalog_dir = _write(tmp_path / "cat" / "u.item",
                         "40|Harbour|2001|x\n41|Café|2002|x\n42|Unseen||x\n"
                         .encode("iso-8859-1"))
    config = tmp_path / "job.json"
    config.write_text(json.dumps({
        "data_paths": {"ratings": ratings_dir, "titles": catalog_dir},
        "encoding": "ISO-8859-1",
        "spark_config": {"spark.sql.shuffle.partitions": "4"},
    }))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    result = run_popular_items(spark, str(config))
    assert result.sparkSession.conf.get("spark.sql.shuffle.partitions") == "4"
    rows = [tuple(r) for r in result.collect()]
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert rows == [(40, 3, "Harbour"), (41, 1, "Café")]


def test_ratings_format_is_a_setting(spark, tmp_path):
    path = str(tmp_path / "ratings_table")
    spark.createDataFrame([(8, 40, 2, 7)], readers.RATINGS_SCHEMA).write.parquet(path)
    assert [tuple(r) for r in readers.read_ratings(spark, path, file_format="parquet").collect()] == [(8, 40, 2, 7)]
