"""The loads leave no row without the rows it refers to, and one row for each key."""

from __future__ import annotations

import pytest

from stellate.plans.bank_quality import load_bank_tables
from stellate.plans.forum_quality import load_forum_tables
from stellate.plans.generate import _permuted_index, _split_index

FORUM = [("posts", "member_id", "members"), ("posts", "community_id", "communities"), ("posts", "flair_id", "flairs"),
         ("flairs", "community_id", "communities"), ("comments", "post_id", "posts"), ("comments", "member_id", "members"),
         ("votes", "member_id", "members"), ("votes", "post_id", "posts")]
BANK = [("accounts", "client_id", "holders"), ("accounts", "card_id", "cards"), ("accounts", "currency_id", "currencies"),
        ("transactions", "account_id", "accounts"), ("exchange_rates", "currency_id", "currencies")]


@pytest.mark.parametrize("load,references", [(load_forum_tables, FORUM), (load_bank_tables, BANK)])
def test_loaded_rows_refer_to_loaded_rows(spark, medium, tmp_path, load, references):
    load(spark, medium, str(tmp_path))
    read = lambda name: spark.read.parquet(f"{tmp_path}/{name}")
    for child, column, parent in references:
        refs = read(child).where(f"{column} is not null")
        assert refs.count() > 0
        assert refs.join(read(parent), column, "left_anti").count() == 0, (child, column)
    if load is load_bank_tables:
        rates = read("exchange_rates")
        assert rates.count() == rates.select("currency_id", "exchange_date").distinct().count()


def test_pairs_are_distinct_and_valid_beyond_64_bits(spark):
    members, posts = 5_000_000_000, 7_000_000_001
    pairs = _permuted_index(2_000, members * posts, 42, spark).select(*_split_index(posts)).collect()
    assert len(set(pairs)) == 2_000
    assert all(1 <= p.ur <= members and 1 <= p.pr <= posts for p in pairs)
