"""Cleaning jobs against their reference SQL in DuckDB, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from reelflow.plans import cleaning
from reelflow.sources.tables import LandedTables
from tests.oracle import assert_same_rows, duck

CASES = {
    "normalize_phone_numbers": (lambda t: cleaning.normalize_phone_numbers(t["customers"]),
                                cleaning.NORMALIZE_PHONE_NUMBERS_SQL),
    "clean_film_titles": (lambda t: cleaning.clean_film_titles(t["films"]),
                          cleaning.CLEAN_FILM_TITLES_SQL),
    "order_total_audit": (lambda t: cleaning.order_total_audit(t["ticket_orders"], t["showtimes"],
                                                               t["films"]),
                          cleaning.ORDER_TOTAL_AUDIT_SQL),
    "shift_showtimes": (lambda t: cleaning.shift_showtimes(t["showtimes"],
                                                           cleaning.SHIFT_SHOWTIMES_DAYS,
                                                           cleaning.SHIFT_SHOWTIMES_HOURS),
                        cleaning.SHIFT_SHOWTIMES_SQL),
}


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_cleaning_matches_sql(spark, request, folder, name):
    sf_dir = request.getfixturevalue(folder)
    build, sql = CASES[name]
    df = build(LandedTables(spark, sf_dir))
    assert_same_rows(df, duck(sf_dir), sql)
