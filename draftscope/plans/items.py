"""Item reports over the landed match table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftscope.operators import items as ops
from draftscope.sources import tables


def item_usage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each item id fills inventory slots, empty slots included."""
    return ops.item_usage(tables.matches(spark, tables_dir), tables.item_catalog(spark, tables_dir))


ITEM_USAGE_COUNTS_SQL = """
with p as (select u.p as s from matches, unnest(players) as u(p)),
slots as (
  select row_number() over () as rid, s.item_0 as a, s.item_1 as b, s.item_2 as c,
         s.item_3 as d, s.item_4 as e, s.item_5 as f from p),
flat as (
  select rid, a as item_id from slots union all select rid, b from slots union all
  select rid, c from slots union all select rid, d from slots union all
  select rid, e from slots union all select rid, f from slots),
c as (select item_id, count(*) as slots, count(distinct rid) as players
      from flat where item_id is not null group by item_id)
select c.item_id, i.localized_name, c.slots, c.players
from c left join item_catalog i on i.id = c.item_id
"""


def item_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often players holding each catalogue item end on the winning side."""
    return ops.item_win_rates(tables.matches(spark, tables_dir), tables.item_catalog(spark, tables_dir))


ITEM_WIN_RATES_SQL = """
with p as (
  select u.p as s, radiant_win = (u.p.player_slot < 128) as won
  from matches, unnest(players) as u(p)
  where radiant_win is not null and u.p.player_slot is not null),
slots as (
  select row_number() over () as rid, won, s.item_0 as a, s.item_1 as b, s.item_2 as c,
         s.item_3 as d, s.item_4 as e, s.item_5 as f from p),
flat as (
  select distinct rid, won, item_id from (
    select rid, won, a as item_id from slots union all select rid, won, b from slots union all
    select rid, won, c from slots union all select rid, won, d from slots union all
    select rid, won, e from slots union all select rid, won, f from slots)),
c as (select item_id, count(*) as holders, sum(case when won then 1 else 0 end)::bigint as wins
      from flat where item_id is not null and item_id <> 0 group by item_id)
select c.item_id, i.localized_name, i.cost, c.holders, c.wins, c.wins / c.holders as win_rate
from c join item_catalog i on i.id = c.item_id
"""


def item_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of items that at least one in a hundred players hold together, and how often their holders win."""
    return ops.item_sets(tables.matches(spark, tables_dir))


ITEM_COMBINATIONS_SQL = """
with p as (
  select u.p as s, radiant_win = (u.p.player_slot < 128) as won
  from matches, unnest(players) as u(p)
  where radiant_win is not null and u.p.player_slot is not null),
b as (
  select won, list_sort(list_distinct(list_filter(
    [s.item_0, s.item_1, s.item_2, s.item_3, s.item_4, s.item_5], lambda x: x is not null and x <> 0))) as basket from p),
n as (select count(*) as n from b),
share as (select i, count(*) / any_value(n.n) as share from (select unnest(basket) as i from b), n group by i),
subsets as (
  select won, list_filter(basket, lambda x, i: (mask >> (i - 1)) & 1 = 1) as items
  from b, range(64) as m(mask) where mask < (1 << len(basket)) and bit_count(mask) > 1),
c as (
  select items, count(*) as holders, count(*) filter (won) as wins from subsets group by items
  having count(*) >= 0.01 * (select n from n)),
e as (
  select items, product(share) as expected
  from (select items, unnest(items) as i from c) join share using (i) group by items)
select items, holders, holders / n, holders / n / expected, wins, wins / holders from c join e using (items), n
"""
