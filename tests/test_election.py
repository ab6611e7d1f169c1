"""The election models on a small hand-made example with hand-derived results.

All rows below are invented for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest

from apura.operators.quality import ELECTION_CHECKS, run_checks
from apura.plans import contests as C
from apura.plans import election as E
from apura.sources.tables import RAW_COLUMNS, RAW_SCHEMA

EXAMPLE = """1,sp,100, ALFA ,1,1,1,10,ANA,60
1,SP,100,ALFA,2,1,1,10,ANA,41
1,SP,100,ALFA,1,1,1,20,BETO,80
1,SP,100,ALFA,1,1,1,95,BRANCO,19
1,SP,200,BETA,1,,1,96,NULO,50
1,SP,200,BETA,1,,1,10,ANA,30
1,RJ,300,GAMA,1,1,1,10,ANA,10
1,RJ,300,GAMA,1,1,1,20,BETO,10
1,RJ,300,GAMA,1,1,3,30,CAIO,201
1,RJ,300,GAMA,1,1,3,40,DORA,19799
1,RJ,300,GAMA,1,1,5,,EVA,7
1,RJ,300,GAMA,1,1,6,60,FABIO,99
1,RJ,300,GAMA,1,1,1,95,BRANCO,0
2,SP,100,ALFA,1,1,1,10,ANA,70
2,SP,100,ALFA,1,1,1,20,BETO,130"""

AS_OF = dt.datetime(2022, 10, 31, 12, 0, 0)


def _int(x):
    return int(x) if x != "" else None


@pytest.fixture(scope="module")
def raw(spark):
    rows = []
    for line in EXAMPLE.splitlines():
        t, uf, m, nm, z, s, c, n, nv, q = line.split(",")
        rows.append((_int(t), 544, uf, _int(m), nm, _int(z), _int(s), _int(c), "CARGO", _int(n), nv, _int(q),
                     dt.datetime(2022, 10, 3)))
    return spark.createDataFrame(rows, RAW_SCHEMA)


@pytest.fixture(scope="module")
def fact(raw):
    return E.vote_fact(E.staged_votes(raw), as_of=AS_OF, num_partitions=3)


def test_row_counts(raw, fact):
    staged = E.staged_votes(raw)
    assert staged.count() == 13
    assert fact.count() == 13
    assert E.national_results(fact).count() == 6
    assert E.state_results(fact).count() == 10
    assert E.municipality_results(fact).count() == 12


def test_national_results(fact):
    got = {(r.turno, r.ranking_nacional): (r.nome_candidato, r.total_votos, r.percentual_nacional,
                                            r.municipios_com_votos, r.estados_com_votos)
           for r in E.national_results(fact).collect()}
    assert got == {
        (1, 1): ("ANA", 141, Decimal("47.00"), 3, 2),
        (1, 2): ("BETO", 90, Decimal("30.00"), 2, 2),
        (1, 3): ("NULO", 50, Decimal("16.67"), 1, 1),
        (1, 4): ("BRANCO", 19, Decimal("6.33"), 1, 1),
        (2, 1): ("BETO", 130, Decimal("65.00"), 1, 1),
        (2, 2): ("ANA", 70, Decimal("35.00"), 1, 1),
    }


def test_fact_rank_is_per_row_and_mart_winner_aggregates(fact):
    alfa = {r.ranking_municipio: (r.nome_candidato, r.quantidade_votos, r.percentual_votos_municipio)
            for r in fact.where("turno = 1 AND codigo_municipio = 100").collect()}
    assert alfa[1] == ("BETO", 80, Decimal("40.00"))
    muni = E.municipality_results(fact).where("turno = 1 AND codigo_municipio = 100").collect()
    winner = [r for r in muni if r.vencedor_municipio]
    assert [(w.nome_candidato, w.total_votos_municipio, w.percentual_no_municipio) for w in winner] == [
        ("ANA", 101, Decimal("50.50"))
    ]
    ana = [r for r in muni if r.nome_candidato == "ANA"][0]
    assert (ana.total_zonas, ana.total_secoes, ana.media_votos_por_secao, ana.min_votos_secao, ana.max_votos_secao) == (
        2, 1, Decimal("50.5"), 41, 60)


def test_blank_leader_means_no_winner_and_no_sections(fact):
    beta = E.municipality_results(fact).where("codigo_municipio = 200").collect()
    assert not any(r.vencedor_municipio for r in beta)
    assert {r.total_secoes for r in beta} == {0}
    top = [r for r in beta if r.ranking_no_municipio == 1][0]
    assert (top.tipo_voto, top.percentual_no_municipio) == ("Nulo", Decimal("62.50"))


def test_tie_goes_to_lower_number_and_exact_rounding(fact):
    gama = {(r.nome_cargo, r.nome_candidato): r for r in E.municipality_results(fact).where("codigo_municipio = 300").collect()}
    assert gama[("Presidente", "ANA")].vencedor_municipio
    assert not gama[("Presidente", "BETO")].vencedor_municipio
    assert gama[("Governador", "CAIO")].percentual_no_municipio == Decimal("1.01")
    assert gama[("Governador", "DORA")].percentual_no_municipio == Decimal("99.00")
    eva = gama[("Senador", "EVA")]
    assert (eva.tipo_voto, eva.percentual_no_municipio, eva.vencedor_municipio) == ("Nominal", Decimal("100.00"), True)


def test_state_mean_over_rows(fact):
    ana_sp = [r for r in E.state_results(fact).collect() if r.uf == "SP" and r.nome_candidato == "ANA" and r.turno == 1][0]
    assert (ana_sp.total_votos_estado, ana_sp.percentual_no_estado, ana_sp.municipios_com_votos,
            ana_sp.media_votos_por_municipio) == (131, Decimal("46.79"), 2, Decimal("44"))


def test_checks_find_the_one_failure(raw, fact):
    staged = E.staged_votes(raw)
    tables = {
        "staging_eleicoes": raw.select(*RAW_COLUMNS),
        "stg_eleicoes": staged,
        "fct_eleicao": fact,
        "mart_resultado_geral_br": E.national_results(fact),
        "mart_resultado_por_estado": E.state_results(fact),
        "mart_resultado_por_municipio": E.municipality_results(fact),
    }
    results = run_checks(tables).collect()
    assert len(results) == 35
    failed = [(r.table_name, r.column_name, r.rule, r.failures) for r in results if not r.passed]
    assert failed == [("stg_eleicoes", "numero_candidato", "not_null", 1)]


def test_bad_values_fail_accepted_values(raw):
    bad = raw.withColumn("nr_turno", raw.nr_turno + 2)
    staged = E.staged_votes(bad)
    checks = [c for c in ELECTION_CHECKS if c.table == "stg_eleicoes"]
    res = {(r.table_name, r.column_name, r.rule): r.failures
           for r in run_checks({"stg_eleicoes": staged}, checks).collect()}
    assert res[("stg_eleicoes", "turno", "accepted_values")] == 2


def test_levels_agree_and_contests_are_valid(fact):
    levels = C.level_consistency(E.national_results(fact), E.state_results(fact), E.municipality_results(fact))
    assert all(r.consistent for r in levels.collect())
    assert all(r.valid for r in C.contest_invariants(E.municipality_results(fact)).collect())


def test_tied_and_no_winner_contests(fact):
    muni = E.municipality_results(fact)
    tied = C.tied_contests(muni).collect()
    assert [(t.codigo_municipio, t.nome_cargo, t.top_votes, list(t.tied_numbers), t.winner_number) for t in tied] == [
        (300, "Presidente", 10, [10, 20], 10)
    ]
    nw = C.no_winner_contests(muni).collect()
    assert [(r.codigo_municipio, r.leading_type, r.best_candidate_name) for r in nw] == [(200, "Nulo", "ANA")]
