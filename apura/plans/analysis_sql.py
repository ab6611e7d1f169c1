"""Result analyses, raw audits and run-log views as DuckDB SQL.

Each constant is one SELECT over relations named after the input tables
(``raw_votes``, ``execution_log``), stating what the Spark job returns.
"""

from __future__ import annotations

from apura.plans.election_sql import MUNICIPALITY_RESULTS_SQL, _FACT_BASE, _pct

RAW_KEYS = ("nr_turno, cd_eleicao, sg_uf, cd_municipio, nm_municipio, nu_zona, nu_secao, cd_cargo, "
            "ds_cargo_pergunta, nr_votavel, nm_votavel, qt_votos")

VOTE_TYPE_BREAKDOWN_SQL = f"""
SELECT turno, uf, nome_cargo, tipo_voto, votes,
       {_pct("votes", "sum(votes) OVER (PARTITION BY turno, uf, nome_cargo)")} AS share
FROM (SELECT turno, uf, nome_cargo, tipo_voto, CAST(sum(quantidade_votos) AS BIGINT) AS votes
      FROM ({_FACT_BASE}) f GROUP BY turno, uf, nome_cargo, tipo_voto) g
"""

ZONE_RESULTS_SQL = f"""
SELECT turno, codigo_municipio, zona, nome_cargo, numero_candidato, nome_candidato, tipo_voto, total_votes, sections,
       {_pct("total_votes", "sum(total_votes) OVER (PARTITION BY turno, codigo_municipio, zona, nome_cargo)")} AS share,
       rnk AS rank, (rnk = 1 AND tipo_voto = 'Nominal') AS is_winner
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY turno, codigo_municipio, zona, nome_cargo
              ORDER BY total_votes DESC, numero_candidato ASC NULLS LAST, nome_candidato ASC NULLS LAST,
                       tipo_voto ASC NULLS LAST) AS BIGINT) AS rnk
  FROM (SELECT turno, codigo_municipio, zona, nome_cargo, numero_candidato, nome_candidato, tipo_voto,
               CAST(sum(quantidade_votos) AS BIGINT) AS total_votes,
               CAST(count(DISTINCT secao) AS BIGINT) AS sections
        FROM ({_FACT_BASE}) f
        GROUP BY turno, codigo_municipio, zona, nome_cargo, numero_candidato, nome_candidato, tipo_voto) g
) r
"""

CONTEST_SUMMARY_SQL = f"""
SELECT turno, codigo_municipio, nome_cargo,
       CAST(sum(total_votos_municipio) AS BIGINT) AS total_votes,
       CAST(count(*) AS BIGINT) AS options,
       max(numero_candidato) FILTER (WHERE ranking_no_municipio = 1) AS leader_number,
       max(nome_candidato) FILTER (WHERE ranking_no_municipio = 1) AS leader_name,
       max(tipo_voto) FILTER (WHERE ranking_no_municipio = 1) AS leader_type,
       CAST(max(total_votos_municipio) FILTER (WHERE ranking_no_municipio = 1) AS BIGINT) AS leader_votes,
       CAST(coalesce(max(total_votos_municipio) FILTER (WHERE ranking_no_municipio = 2), 0) AS BIGINT)
         AS runner_up_votes,
       CAST(max(total_votos_municipio) FILTER (WHERE ranking_no_municipio = 1)
            - coalesce(max(total_votos_municipio) FILTER (WHERE ranking_no_municipio = 2), 0) AS BIGINT)
         AS margin_votes,
       bool_or(vencedor_municipio) AS has_winner,
       (count(*) > 1 AND coalesce(max(total_votos_municipio) FILTER (WHERE ranking_no_municipio = 2), 0)
          = max(total_votos_municipio) FILTER (WHERE ranking_no_municipio = 1)) AS tied_first
FROM ({MUNICIPALITY_RESULTS_SQL}) m
GROUP BY turno, codigo_municipio, nome_cargo
"""

EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT {RAW_KEYS}, created_at, CAST(count(*) AS BIGINT) AS copies
FROM raw_votes GROUP BY ALL HAVING count(*) >= 2
"""

REPEATED_LOADS_SQL = f"""
SELECT {RAW_KEYS}, CAST(count(DISTINCT created_at) AS BIGINT) AS loads, CAST(count(*) AS BIGINT) AS copies,
       min(created_at) AS first_load, max(created_at) AS last_load
FROM raw_votes GROUP BY ALL HAVING count(DISTINCT created_at) >= 2
"""

MUNICIPALITY_FRESHNESS_SQL = """
SELECT nr_turno, cd_municipio, min(created_at) AS first_load, max(created_at) AS last_load,
       CAST(count(DISTINCT created_at) AS BIGINT) AS loads, CAST(count(*) AS BIGINT) AS rows
FROM raw_votes GROUP BY nr_turno, cd_municipio
"""

STAGING_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT CASE WHEN qt_votos IS NULL THEN 'votes_null'
              WHEN qt_votos <= 0 THEN 'votes_not_positive'
              WHEN sg_uf IS NULL THEN 'state_null'
              WHEN nm_municipio IS NULL THEN 'municipality_null'
              WHEN cd_cargo IS NULL THEN 'office_null'
              WHEN cd_cargo NOT IN (1, 3, 5) THEN 'office_not_selected' END AS reason,
         {RAW_KEYS}, created_at
  FROM raw_votes) r
WHERE reason IS NOT NULL
"""

_DURATION = "CAST(epoch_us(end_time) - epoch_us(start_time) AS DOUBLE) / 1000000.0"
_STATUS = "lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g'))"

TASK_DURATIONS_SQL = f"""
SELECT dag_id, task_id, CAST(count(*) AS BIGINT) AS runs, CAST(count(d) AS BIGINT) AS timed_runs,
       avg(d) AS mean_seconds, min(d) AS min_seconds, max(d) AS max_seconds, sum(d) AS total_seconds
FROM (SELECT *, {_DURATION} AS d FROM execution_log) l
GROUP BY dag_id, task_id
"""

DAILY_RUNS_SQL = f"""
SELECT CAST(start_time AS DATE) AS day, dag_id, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE {_STATUS} = 'failed') AS BIGINT) AS failures,
       CAST(coalesce(sum(records_processed), 0) AS BIGINT) AS records
FROM execution_log WHERE start_time IS NOT NULL
GROUP BY CAST(start_time AS DATE), dag_id
"""

RUN_RETRIES_SQL = """
SELECT dag_id, task_id, execution_date, CAST(count(*) AS BIGINT) AS attempts,
       min(start_time) AS first_start, max(start_time) AS last_start, max(final) AS final_status
FROM (
  SELECT *, first_value(status) OVER (PARTITION BY dag_id, task_id, execution_date
                                      ORDER BY start_time DESC NULLS LAST, id DESC) AS final
  FROM execution_log
  WHERE dag_id IS NOT NULL AND task_id IS NOT NULL AND execution_date IS NOT NULL
) l
GROUP BY dag_id, task_id, execution_date
HAVING count(*) >= 2
"""
