"""Results of all levels against the separate models, and bitmaps against plain distinct counts."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from apura.plans import levels
from apura.plans.election import OPTION, fact_base, national_results, staged_votes, staged_votes_at, state_results

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_levels_agree_with_models(spark, folder):
    if not os.path.isdir(data_dir(folder)):
        pytest.skip("no such folder")
    staged = staged_votes_at(spark, data_dir(folder))
    found = levels.results_by_level(staged).cache()
    country = {tuple(r) for r in found.where("level = 'country'").select("turno", *OPTION, "votes", "share", "rank").collect()}
    assert country == {tuple(r) for r in national_results(fact_base(staged)).select("turno", *OPTION, "total_votos", "percentual_nacional", "ranking_nacional").collect()}
    state = {tuple(r) for r in found.where("level = 'state'").select("turno", "uf", "nome_cargo", *OPTION, "votes", "share", "rank").collect()}
    assert state == {tuple(r) for r in state_results(fact_base(staged)).select("turno", "uf", "nome_cargo", *OPTION, "total_votos_estado", "percentual_no_estado", "ranking_no_estado").collect()}

    expected = defaultdict(lambda: [0, set()])
    for r in staged.collect():
        place = (r.uf, r.codigo_municipio, r.zona, r.secao)
        for depth in range(2, 5 if r.secao is not None else 4):
            entry = expected[(r.turno, levels.LEVELS[depth], *place[:depth], *[None] * (4 - depth), r.nome_cargo, r.numero_candidato, r.nome_candidato, r.tipo_voto)]
            entry[0] += r.quantidade_votos
            entry[1] |= {place[1:]} if r.secao is not None else set()
    below = {tuple(r)[:10]: (r.votes, r.sections) for r in found.where("level not in ('country', 'state')").collect()}
    assert below == {k: (v, len(s)) for k, (v, s) in expected.items()}
    found.unpersist()


@pytest.mark.parametrize("folder", FOLDERS)
def test_merged_bitmaps_equal_a_recount(spark, folder):
    if not os.path.isdir(data_dir(folder)):
        pytest.skip("no such folder")
    raw = spark.read.parquet(f"{data_dir(folder)}/raw_votes.parquet")
    found = {tuple(r) for r in levels.refreshed_reach(raw, "marts.test_reach").collect()}
    again = staged_votes(raw).groupBy(*levels.REACH_KEYS).agg(F.count_distinct("zona").alias("zones"), F.count_distinct("secao").alias("sections"))
    assert found == {tuple(r) for r in again.where("zones + sections > 0").collect()}
