"""End-to-end CLI tests, from loading landing files to computing ratings and exporting reviews."""

import json

import pyarrow.parquet as pq
import pytest

from shelftalk.cli import main
from tests.support.builders import make_hb_feed, make_hb_page


@pytest.mark.usefixtures("spark")
def test_load_collect_rate_and_export(tmp_path):
    tables = make_hb_feed(tmp_path / "data", (5, [make_hb_page(5, 4, 3, stars=4)]))
    landing_dir, captures_dir, store_dir, report_dir, rating_dir, export_dir = (
        str(tmp_path / name)
        for name in ("landing", "loaded", "store", "report", "rating", "export")
    )
    listing_json, reviews_json = (
        json.dumps(row, default=str) for row in tables.rows["captures"]
    )
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "first").write_text(listing_json)
    main(["load", landing_dir, captures_dir])

    (tmp_path / "landing" / "second").write_text(f"{listing_json}\n{reviews_json}")
    collect_args = ["--sites", "hb", "--lossless", "--landing", landing_dir]
    main(
        [
            "collect",
            tables.path,
            "--captures",
            captures_dir,
            "--store",
            store_dir,
            *collect_args,
            "--output",
            report_dir,
        ]
    )
    main(["run", "product_rating", store_dir, "--output", rating_dir])
    main(["export", store_dir, export_dir])

    assert pq.read_table(report_dir)["rows_added"].to_pylist() == [2]
    assert pq.read_table(rating_dir)["mean_stars"].to_pylist() == [4.0]
    (csv_file,) = (tmp_path / "export" / "source=hb").glob("*.csv")
    assert len(csv_file.read_text().splitlines()) == 3

    main(["history", store_dir, "--feeds", "1", "--output", str(tmp_path / "history")])
    main(["number", store_dir, "--output", str(tmp_path / "numbers")])
    path_args = [
        "--captures",
        captures_dir,
        "--store",
        store_dir,
        "--output",
        str(tmp_path / "retired"),
    ]
    main(["thin", tables.path, "--keep-runs", "0", *path_args])
    assert pq.read_table(tmp_path / "history")["review_count"].to_pylist() == [2]
    assert sorted(pq.read_table(tmp_path / "numbers")["site_row_no"].to_pylist()) == [
        1,
        2,
    ]
    assert pq.read_table(tmp_path / "retired").num_rows == 2


def test_jobs_command_lists_descriptions(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions["newest_reviews"] == "Each product's ten newest reviews."


@pytest.mark.parametrize(
    "arguments",
    [["collect", "data", "--sites", "zz"], ["run", "no_such_job", "data"], []],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
