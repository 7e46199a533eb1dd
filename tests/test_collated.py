"""The collated report merges spellings exactly as a case-, accent- and space-blind fold."""

from __future__ import annotations

import unicodedata

from deskpulse.plans import tickets_by_area as tba
from deskpulse.sources.tables import read_parquet_tables


def fold(text: str) -> str:
    stripped = "".join(c for c in unicodedata.normalize("NFD", text)
                       if not unicodedata.combining(c))
    return stripped.casefold().rstrip(" ")


def test_collated_counts_are_folded_binary_counts(spark, data_dir):
    tables = read_parquet_tables(spark, f"{data_dir}/sf0.01")
    binary = tba.group_area_counts(tables, tba.DEFAULT_START, tba.DEFAULT_END, (6,)).collect()
    want: dict[tuple, int] = {}
    spellings: dict[tuple, set] = {}
    for r in binary:
        key = (r.groups_id, fold(r.categoria_nivel2))
        want[key] = want.get(key, 0) + r.qtde_chamados
        spellings.setdefault(key, set()).add(r.categoria_nivel2)
    got = tba.tickets_by_area_collated(tables).collect()
    assert len(got) == len(want)
    merged = [r for r in got if len(r.variants) > 1]
    assert merged, "the data holds spellings that differ by case, accent or trailing space"
    assert sorted(r.qtde_chamados for r in got) == sorted(want.values())
    assert sorted(tuple(r.variants) for r in got) == sorted(
        tuple(sorted(v)) for v in spellings.values())
