"""The election models as DuckDB SQL, stating what the Spark jobs return.

Each constant is one SELECT over a relation named ``raw_votes`` holding the
raw vote columns. Shares and means use the same integer formula as the
Spark code (exact, half away from zero), because floating-point division
rounds some shares the wrong way.
"""

from __future__ import annotations


def _ratio(num: str, den: str, scale: int) -> str:
    """``num / den`` rounded half away from zero to ``scale`` places, for num >= 0 and den > 0."""
    f = 10**scale
    q = f"(CAST(2 * {f} AS BIGINT) * CAST({num} AS BIGINT) + CAST({den} AS BIGINT)) // (2 * CAST({den} AS BIGINT))"
    if scale == 0:
        return f"CAST({q} AS DECIMAL(38,0))"
    return f"CAST(CAST({q} AS DECIMAL(38,0)) * CAST(1 AS DECIMAL(38,{scale})) / {f} AS DECIMAL(38,{scale}))"


def _pct(num: str, den: str) -> str:
    return _ratio(f"100 * CAST({num} AS BIGINT)", den, 2)


STAGED_VOTES_SQL = """
SELECT
  CAST(nr_turno AS INTEGER) AS turno,
  CAST(cd_eleicao AS INTEGER) AS codigo_eleicao,
  upper(trim(sg_uf, ' ')) AS uf,
  CAST(cd_municipio AS INTEGER) AS codigo_municipio,
  trim(nm_municipio, ' ') AS nome_municipio,
  CAST(nu_zona AS INTEGER) AS zona,
  CAST(nu_secao AS INTEGER) AS secao,
  CAST(cd_cargo AS INTEGER) AS codigo_cargo,
  trim(ds_cargo_pergunta, ' ') AS cargo,
  CAST(nr_votavel AS INTEGER) AS numero_candidato,
  trim(nm_votavel, ' ') AS nome_candidato,
  CAST(qt_votos AS INTEGER) AS quantidade_votos,
  created_at,
  CASE WHEN nr_votavel = 95 THEN 'Branco' WHEN nr_votavel = 96 THEN 'Nulo' ELSE 'Nominal' END AS tipo_voto,
  CASE WHEN cd_cargo = 1 THEN 'Presidente' WHEN cd_cargo = 3 THEN 'Governador'
       WHEN cd_cargo = 5 THEN 'Senador' ELSE 'Outro' END AS nome_cargo
FROM raw_votes
WHERE qt_votos > 0 AND sg_uf IS NOT NULL AND nm_municipio IS NOT NULL AND cd_cargo IS NOT NULL
  AND cd_cargo IN (1, 3, 5)
"""

_FACT_BASE = f"""
SELECT turno, uf, codigo_municipio, nome_municipio, zona, secao, codigo_cargo, nome_cargo, numero_candidato,
       nome_candidato, tipo_voto, quantidade_votos, codigo_eleicao, created_at,
       CAST(TIMESTAMP '2000-01-01 00:00:00' AS TIMESTAMP) AS updated_at
FROM ({STAGED_VOTES_SQL}) staged
"""

VOTE_FACT_SQL = f"""
SELECT turno, uf, codigo_municipio, nome_municipio, zona, secao, codigo_cargo, nome_cargo, numero_candidato,
       nome_candidato, tipo_voto, quantidade_votos, codigo_eleicao, created_at, updated_at,
       {_pct("quantidade_votos", "contest_total")} AS percentual_votos_municipio,
       CAST(row_number() OVER (
         PARTITION BY uf, codigo_municipio, nome_cargo, turno
         ORDER BY quantidade_votos DESC, numero_candidato ASC NULLS LAST, nome_candidato ASC NULLS LAST,
                  nome_municipio ASC NULLS LAST, zona ASC NULLS LAST, secao ASC NULLS LAST,
                  codigo_cargo ASC NULLS LAST, tipo_voto ASC NULLS LAST, codigo_eleicao ASC NULLS LAST,
                  created_at ASC NULLS LAST) AS BIGINT) AS ranking_municipio
FROM (
  SELECT *, sum(quantidade_votos) OVER (PARTITION BY uf, codigo_municipio, nome_cargo, turno) AS contest_total
  FROM ({_FACT_BASE}) f
) t
"""

NATIONAL_RESULTS_SQL = f"""
SELECT turno,
       CAST(row_number() OVER (PARTITION BY turno ORDER BY total_votos DESC, numero_candidato ASC NULLS LAST,
            nome_candidato ASC NULLS LAST, tipo_voto ASC NULLS LAST) AS BIGINT) AS ranking_nacional,
       numero_candidato, nome_candidato, tipo_voto, total_votos,
       {_pct("total_votos", "sum(total_votos) OVER (PARTITION BY turno)")} AS percentual_nacional,
       municipios_com_votos, estados_com_votos, updated_at
FROM (
  SELECT turno, numero_candidato, nome_candidato, tipo_voto,
         CAST(sum(quantidade_votos) AS BIGINT) AS total_votos,
         CAST(count(DISTINCT codigo_municipio) AS BIGINT) AS municipios_com_votos,
         CAST(count(DISTINCT uf) AS BIGINT) AS estados_com_votos,
         max(updated_at) AS updated_at
  FROM ({_FACT_BASE}) f
  WHERE nome_cargo = 'Presidente'
  GROUP BY turno, nome_cargo, numero_candidato, nome_candidato, tipo_voto
) g
"""

STATE_RESULTS_SQL = f"""
SELECT turno, uf, nome_cargo,
       CAST(row_number() OVER (PARTITION BY turno, uf, nome_cargo ORDER BY total_votos_estado DESC,
            numero_candidato ASC NULLS LAST, nome_candidato ASC NULLS LAST, tipo_voto ASC NULLS LAST) AS BIGINT)
         AS ranking_no_estado,
       numero_candidato, nome_candidato, tipo_voto, total_votos_estado,
       {_pct("total_votos_estado", "sum(total_votos_estado) OVER (PARTITION BY turno, uf, nome_cargo)")}
         AS percentual_no_estado,
       municipios_com_votos,
       {_ratio("total_votos_estado", "n_rows", 0)} AS media_votos_por_municipio,
       updated_at
FROM (
  SELECT turno, uf, nome_cargo, numero_candidato, nome_candidato, tipo_voto,
         CAST(sum(quantidade_votos) AS BIGINT) AS total_votos_estado,
         CAST(count(DISTINCT codigo_municipio) AS BIGINT) AS municipios_com_votos,
         count(*) AS n_rows,
         max(updated_at) AS updated_at
  FROM ({_FACT_BASE}) f
  WHERE nome_cargo IN ('Presidente', 'Governador')
  GROUP BY turno, uf, nome_cargo, numero_candidato, nome_candidato, tipo_voto
) g
"""

MUNICIPALITY_RESULTS_SQL = f"""
SELECT turno, uf, codigo_municipio, nome_municipio, nome_cargo, ranking_no_municipio, numero_candidato,
       nome_candidato, tipo_voto, total_votos_municipio, percentual_no_municipio,
       (ranking_no_municipio = 1 AND tipo_voto = 'Nominal') AS vencedor_municipio,
       total_zonas, total_secoes, media_votos_por_secao, min_votos_secao, max_votos_secao, updated_at
FROM (
  SELECT *,
         CAST(row_number() OVER (PARTITION BY turno, codigo_municipio, nome_cargo ORDER BY total_votos_municipio DESC,
              numero_candidato ASC NULLS LAST, nome_candidato ASC NULLS LAST, uf ASC NULLS LAST,
              nome_municipio ASC NULLS LAST, tipo_voto ASC NULLS LAST) AS BIGINT) AS ranking_no_municipio,
         {_pct("total_votos_municipio", "sum(total_votos_municipio) OVER (PARTITION BY turno, codigo_municipio, nome_cargo)")}
           AS percentual_no_municipio,
         {_ratio("total_votos_municipio", "n_rows", 1)} AS media_votos_por_secao
  FROM (
    SELECT turno, uf, codigo_municipio, nome_municipio, nome_cargo, numero_candidato, nome_candidato, tipo_voto,
           CAST(sum(quantidade_votos) AS BIGINT) AS total_votos_municipio,
           CAST(count(DISTINCT zona) AS BIGINT) AS total_zonas,
           CAST(count(DISTINCT secao) AS BIGINT) AS total_secoes,
           count(*) AS n_rows,
           min(quantidade_votos) AS min_votos_secao,
           max(quantidade_votos) AS max_votos_secao,
           max(updated_at) AS updated_at
    FROM ({_FACT_BASE}) f
    GROUP BY turno, uf, codigo_municipio, nome_municipio, nome_cargo, numero_candidato, nome_candidato, tipo_voto
  ) g
) r
"""

TOP_NATIONAL_CANDIDATES_SQL = f"""
SELECT ranking_nacional, nome_candidato, total_votos, percentual_nacional
FROM ({NATIONAL_RESULTS_SQL}) n
WHERE turno = 2 AND tipo_voto = 'Nominal'
ORDER BY ranking_nacional
LIMIT 10
"""

PRESIDENT_BY_STATE_SQL = f"""
SELECT uf, ranking_no_estado, nome_candidato, total_votos_estado, percentual_no_estado
FROM ({STATE_RESULTS_SQL}) s
WHERE nome_cargo = 'Presidente' AND turno = 2
ORDER BY uf, ranking_no_estado
"""

MUNICIPALITIES_WON_SQL = f"""
SELECT turno, codigo_municipio, nome_cargo, uf, nome_municipio, nome_candidato, total_votos_municipio
FROM ({MUNICIPALITY_RESULTS_SQL}) m
WHERE vencedor_municipio AND nome_candidato LIKE '%MA%'
"""


def over(sql: str, source_sql: str) -> str:
    """The same query over another relation than ``raw_votes`` (given as a SELECT)."""
    return f"WITH raw_votes AS ({source_sql})\n{sql}"
