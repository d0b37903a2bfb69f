"""Test the dashboard's JSON reports and sales search on a small handwritten dataset."""

import datetime
import json
from pathlib import Path

import pytest

from cartpulse.plans.dashboard import reports
from cartpulse.plans.search import answers, words
from cartpulse.plans.search.index import sale_term_index
from cartpulse.sources.warehouse import Warehouse
from tests.support import (
    DAY,
    Shop,
    create_df,
    order,
    record,
    collect_rows,
    read_text_lines,
)

# Titles: a phone, a phone case, and a hand-operated coffee machine.
TITLES = {
    "1": "小米Play 4GB+64GB 手机",
    "2": "手机",
    "3": "手机壳 red",
    "4": "手动 咖啡机",
    "5": None,
}


def request(search_id, keyword, start_page=1, page_size=10):
    pagination = {"start_page": start_page, "page_size": page_size}
    return {"search_id": search_id, "sale_date": DAY, "keyword": keyword, **pagination}


@pytest.fixture(scope="module")
def little_shop(spark, tmp_path_factory):
    shop = Shop.empty(tmp_path_factory.mktemp("little"))
    launches = [(-3600, "old"), (3600, "old"), (7200, "old"), (7200, "new")]
    shop.land("startup_log", [record(seconds, mid=mid) for seconds, mid in launches])
    shop.land(
        "order_info", [order(0, n, user_id=n, total_amount="2.505") for n in TITLES]
    )
    shop.land(
        "order_detail",
        [record(0, id=n, order_id=n, sku_name=title) for n, title in TITLES.items()],
    )
    buyers = [("1", "M", "2004-01-20"), ("2", "M", "2004-01-21")]
    shop.land(
        "user_info",
        [
            record(0, id=n, gender=gender, birthday=birthday)
            for n, gender, birthday in buyers
        ],
    )
    keywords = ["手机", "PLAY 64gb play", "pla", "+++"]
    shop.land(
        "search_requests", [*map(request, range(4), keywords), request(4, "手机", 0)]
    )
    return shop


def test_totals_are_written_and_served_as_json(spark, little_shop, output):
    def fetch_totals(day):
        report = json.loads(reports.totals_of_day(spark, output, day).first().report)
        return {metric["id"]: metric["value"] for metric in report}

    reports.realtime_total_report(spark, little_shop.path, output)
    [written_report] = map(
        json.loads, read_text_lines(f"{output}/reports/totals/report_date={DAY}")
    )
    assert [list(metric) for metric in written_report] == [["id", "name", "value"]] * 3
    assert [metric["value"] for metric in written_report] == [2, 1, 12.55]
    assert fetch_totals(DAY) == {"dau": 2, "new_mid": 1, "order_amount": 12.55}
    assert fetch_totals(None) == {"dau": 0, "new_mid": 0, "order_amount": 0}


def test_hourly_metrics_are_written_and_served_as_json(spark, little_shop, output):
    def fetch_hourly_report(metric_id, day_offset):
        day = DAY + datetime.timedelta(days=day_offset)
        return json.loads(
            reports.hours_of_day(spark, output, metric_id, day).first().report
        )

    reports.realtime_hours_report(spark, little_shop.path, output)
    [written_report] = read_text_lines(
        f"{output}/reports/hours/metric_id=dau/report_date={DAY}"
    )
    expected = {"today": {"01": 1, "02": 1}, "yesterday": {"23": 1}}
    assert json.loads(written_report) == fetch_hourly_report("dau", 0) == expected
    assert fetch_hourly_report("order_amount", 1) == {
        "today": {},
        "yesterday": {"00": 12.55},
    }
    assert fetch_hourly_report("order_amount", 2) == {"today": {}, "yesterday": {}}
    with pytest.raises(ValueError, match="unknown metric"):
        fetch_hourly_report("new_mid", 0)


def test_search_requires_all_tokens_and_computes_percentages_over_all_hits(
    spark, little_shop, output
):
    assert collect_rows(
        answers.sale_search_report(spark, little_shop.path, output)
    ) == [
        (0, 4, 50.0, 0.0, 25.0, 25.0, 0.0, ("2", "3", "4", "1")),
        (1, 1, 100.0, 0.0, 0.0, 100.0, 0.0, ("1",)),
        (2, 0, 0.0, 0.0, 0.0, 0.0, 0.0, ()),
        (3, 0, 0.0, 0.0, 0.0, 0.0, 0.0, ()),
    ]
    assert len(read_text_lines(f"{output}/reports/search")) == 4
    invalid_requests_df = Warehouse(spark, output).open(answers.INVALID_REQUESTS).read()
    assert collect_rows(invalid_requests_df, "search_id") == [(4,)]

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    temp_paths_before = set(checkpoint_dir.glob("*/temporary-*"))
    response = json.loads(
        answers.search_sales(spark, output, DAY, "机手", 2, 3).first().answer
    )
    assert set(checkpoint_dir.glob("*/temporary-*")) == temp_paths_before
    assert response["total"] == 4
    assert [sale["sku_name"] for sale in response["detail"]] == [TITLES["1"]]
    chart_values = [
        [option["value"] for option in chart["options"]] for chart in response["stat"]
    ]
    assert chart_values == [[50, 0], [25, 25, 0]]
    with pytest.raises(ValueError, match="start at 1"):
        answers.search_sales(spark, output, DAY, "手机", page=0)


def test_search_from_stored_index_does_not_require_sales_table(
    spark, little_shop, output
):
    sale_term_index(spark, little_shop.path, output)
    result_df = answers.search_sales(
        spark, output, DAY, "手机", missing_age=0, from_index=True
    )
    response = json.loads(result_df.first().answer)
    assert [sale["order_detail_id"] for sale in response["detail"]] == [
        "2",
        "3",
        "4",
        "1",
    ]
    assert [option["value"] for option in response["stat"][1]["options"]] == [75, 25, 0]
    other_date_df = answers.search_sales(
        spark, output, DAY.replace(year=2020), "+", from_index=True
    )
    assert json.loads(other_date_df.first().answer)["total"] == 0


def test_segmented_search_matches_whole_words_only(spark, little_shop, tmp_path):
    dictionary_path = tmp_path / "words.txt"
    dictionary_path.write_text(
        "手机\n 手机壳 \n咖啡机\n(not a word\n", encoding="utf-8"
    )
    result_df = words.sale_search_word_segmented(
        spark, little_shop.path, str(dictionary_path)
    )
    assert collect_rows(result_df, "search_id", "words", "page_ids")[0] == (
        0,
        ("手机",),
        ("2", "1"),
    )


def test_learned_words_exclude_compounds_and_rare_sequences(spark):
    titles = [
        f"{term} {n}"
        for term in ("小米", "手机", "小米手机", "手机壳")
        for n in range(3)
    ]
    vocabulary_df = words.learn_words(
        create_df(spark, zip([*titles, "咖啡"]), "sku_name STRING")
    )
    assert collect_rows(vocabulary_df) == [("小米",), ("手机",), ("手机壳",)]


def test_learned_words_have_no_length_limit(spark):
    titles_df = create_df(
        spark, [(f"全自动滚筒洗烘一体机 {n}",) for n in range(3)], "sku_name STRING"
    )
    assert collect_rows(words.learn_words(titles_df)) == [("全自动滚筒洗烘一体机",)]
