import os

import pytest
from pyspark.sql import functions as F

from shopstream.operators import dimensions as dm, orders as od
from shopstream.plans import queries as Q
from shopstream.plans.layers import Warehouse


@pytest.fixture(scope="module")
def w(spark, data_dir):
    return Warehouse(spark, os.path.join(data_dir, "sf0.001"))


def test_every_timed_line_is_paired_or_reported(w):
    r = w.routed
    details = od.detail_facts(r).filter(F.col("detail_ms").isNotNull())
    paired = w.order_pairs.select("detail_seq").distinct().count()
    lost = od.unjoined_order_lines(od.order_facts(r), od.detail_facts(r)).count()
    assert paired + lost == details.count()


def test_as_of_arrival_matches_brute_force(spark, w):
    versions = {}
    for row in dm.dimension_changes(w.routed).collect():
        versions.setdefault((row.dim_table, row.id, row.column_name), []).append((row.seq, row.value))

    def as_of(table, key, col, seq):
        if key is None:
            return None
        earlier = [v for v in versions.get((table, str(key), col), []) if v[0] < seq]
        return max(earlier)[1] if earlier else None

    got = {(r.detail_id, r.order_id, r.sku_id): r for r in Q.order_wide_as_of_arrival(spark, w.root).collect()}
    pairs = w.order_pairs.select("detail_id", "order_id", "sku_id", "province_id", "user_id", "detail_seq").collect()
    assert len(got) == len({(p.detail_id, p.order_id, p.sku_id) for p in pairs})
    for p in pairs:
        g = got[(p.detail_id, p.order_id, p.sku_id)]
        s = p.detail_seq
        assert g.sku_name == as_of("dim_sku_info", p.sku_id, "sku_name", s)
        spu = as_of("dim_sku_info", p.sku_id, "spu_id", s)
        assert g.spu_name == as_of("dim_spu_info", spu, "spu_name", s)
        tm = as_of("dim_sku_info", p.sku_id, "tm_id", s)
        assert g.tm_name == as_of("dim_base_trademark", tm, "tm_name", s)
        assert g.province_name == as_of("dim_base_province", p.province_id, "name", s)
        assert g.user_gender == as_of("dim_user_info", p.user_id, "gender", s)
