"""Official names and results by code, on rows made up for the test."""

import datetime as dt

from apura.plans.election import staged_votes
from apura.plans.names import unify
from apura.sources.tables import RAW_SCHEMA


def test_spellings_no_longer_split_votes(spark):
    def vote(uf, town, name, office, number, candidate, votes):
        return (1, 1, uf, town, name, 1, 1, office, "x", number, candidate, votes, dt.datetime(2022, 10, 2))

    rows = [
        vote("SP", 10, "Sao Jose", 1, 13, "ANA", 4), vote("SP", 10, "São José", 1, 13, "Ana", 3), vote("SP", 10, "São José", 1, 22, "RUI", 6),
        vote("RJ", 20, "NITEROI", 1, 13, "ANA", 1), vote("RJ", 20, "NITEROI", 1, 95, None, 1),
        # Governors of two states share a number.
        vote("SP", 10, "São José", 3, 40, "EVA", 2), vote("RJ", 20, "NITEROI", 3, 40, "LIA", 2),
        vote("SP", None, "?", 1, 13, "ANA", 9), vote("SP", 10, "São José", 1, None, "ANA", 9),
    ]
    got = {(r.codigo_municipio, r.nome_cargo, r.numero_candidato): r for r in unify(staged_votes(spark.createDataFrame(rows, RAW_SCHEMA))).collect()}
    assert len(got) == 6
    first = got[10, "Presidente", 13]
    assert (first.nome_municipio, first.nome_candidato, first.total_votos, first.ranking, first.vencedor, str(first.percentual)) == ("São José", "ANA", 7, 1, True, "53.85")
    assert (got[20, "Governador", 40].nome_candidato, got[10, "Governador", 40].nome_candidato) == ("LIA", "EVA")
    # A tie goes to the smaller number; a blank vote has no name and never wins.
    assert (got[20, "Presidente", 13].vencedor, got[20, "Presidente", 95].vencedor, got[20, "Presidente", 95].nome_candidato) == (True, False, None)
    assert spark.table("staging.unidentified_votes").count() == 2
