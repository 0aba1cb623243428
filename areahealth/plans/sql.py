"""Reference SQL of the jobs in ``jobs.py``, for checking them with DuckDB.

Each constant is a standalone query over views named after the landed
sources (``death_records``, ``population_estimates`` and so on) and returns
what the job of the same name returns. The code lists are written as ranges
tested on the letter and number of a code, an independent formulation of
the expanded lists the jobs use.
"""

from __future__ import annotations


def _ranges(col: str, ranges: str) -> str:
    """SQL predicate: ``col`` is a letter and two digits inside one of the ranges."""
    terms = []
    for part in ranges.split(","):
        first, _, last = part.strip().partition("-")
        last = last or first
        terms.append(
            f"(substr({col}, 1, 1) = '{first[0]}' AND TRY_CAST(substr({col}, 2, 2) AS INTEGER) BETWEEN {int(first[1:])} AND {int(last[1:])})"
        )
    return f"(regexp_matches({col}, '^[A-Z][0-9][0-9]$') AND ({' OR '.join(terms)}))"


# Same published ranges as the catalogue, restated for the SQL checks.
_AVOIDABLE = (
    "A00-A05, A15-A19, A33-A37, A50-A53, A80, B05-B06, B16, B26, B50-B52, E10-E14, I10-I11, I20, I50, "
    "J00-J03, J06, J13-J15, J18, J45-J46, O00-O08, O10-O16, O20-O26, O40-O46, O60-O68, O70-O75, O85-O91, "
    "P00-P05, P07-P08, P20-P28, P35-P39"
)
_SENSITIVE = (
    "A00-A09, A33-A37, A46, A80, B06, B16, B26, B50-B52, B54, D50, E10-E14, E40-E46, G40-G41, H66, "
    "I10-I11, I20, I50, J00-J03, J06, J13-J15, J18, J31, J41-J46, K25-K28, L01-L04, L08, N10-N13, N30, "
    "N34, N39, N70-N73, N75-N76, O23"
)

AVOIDABLE_PREDICATE = _ranges("cid3", _AVOIDABLE)
SENSITIVE_PREDICATE = _ranges("cid3", _SENSITIVE)
DIABETES_PREDICATE = _ranges("cid3", "E10-E14")

_AGE = "CASE WHEN TRY_CAST(IDADE AS DOUBLE) < 400 THEN 0.0 ELSE TRY_CAST(IDADE AS DOUBLE) - 400 END"
_CHRONIC = (
    "((age BETWEEN 30 AND 69 AND (starts_with(cid3, 'I') OR starts_with(cid3, 'C') OR starts_with(cid3, 'J')))"
    " OR starts_with(cid3, 'E1'))"
)

DEATHS_CTE = f"""d AS (
  SELECT NUMERODO, substr(CODMUNRES, 1, 6) AS c, ano, uf, DTOBITO, IDADE, SEXO, CAUSABAS, ASSISTMED,
         upper(substr(CAUSABAS, 1, 3)) AS cid3, {_AGE} AS age
  FROM death_records
)"""

BIRTHS_CTE = """b AS (
  SELECT substr(CODMUNRES, 1, 6) AS c, ano, PARTO, CONSULTAS FROM birth_records
)"""

ADMISSIONS_CTE = """a AS (
  SELECT substr(MUNIC_RES, 1, 6) AS c, ano, upper(substr(DIAG_PRINC, 1, 3)) AS cid3, QT_DIARIAS, VAL_TOT
  FROM admission_records
)"""

_VALUE = "COALESCE(CAST(TRUNC(TRY_CAST(V AS DOUBLE)) AS BIGINT), 0)"

SPINE_CTE = f"""est AS (
  SELECT substr(D1C, 1, 6) AS codmun, ano, {_VALUE} AS populacao, ordem
  FROM population_estimates WHERE ordem <> 0 AND ano <= 2021
), cen AS (
  SELECT substr(D1C, 1, 6) AS codmun, 2022 AS ano, {_VALUE} AS populacao, ordem
  FROM census_counts WHERE ordem <> 0
), tabs AS (
  SELECT codmun, ano, arg_min(populacao, ordem) AS populacao FROM (
    SELECT * FROM est UNION ALL SELECT * FROM cen
  ) WHERE length(codmun) = 6 AND populacao > 0 GROUP BY codmun, ano
), spine AS (
  SELECT codmun, CAST(ano AS INTEGER) AS ano, CAST(populacao AS BIGINT) AS populacao
  FROM tabs WHERE ano BETWEEN 2016 AND 2022
)"""

MORTALITY_COUNTS = f"""WITH {DEATHS_CTE}
SELECT c AS codmunres, ano,
  CAST(count(*) AS BIGINT) AS obitos_total,
  CAST(count(*) FILTER (WHERE age = 0) AS BIGINT) AS obitos_infantis,
  CAST(count(*) FILTER (WHERE starts_with(cid3, 'O')) AS BIGINT) AS obitos_maternos,
  CAST(count(*) FILTER (WHERE {_CHRONIC}) AS BIGINT) AS obitos_dcnt_30_69,
  CAST(count(*) FILTER (WHERE {AVOIDABLE_PREDICATE}) AS BIGINT) AS obitos_evitaveis,
  CAST(count(*) FILTER (WHERE ASSISTMED IN ('2', '9', '')) AS BIGINT) AS obitos_sem_assist,
  CAST(count(*) FILTER (WHERE starts_with(cid3, 'R')) AS BIGINT) AS obitos_mal_definidos,
  CAST(sum(CASE WHEN age < 75 THEN 75 - age ELSE 0 END) AS DOUBLE) AS apvp
FROM d WHERE c IS NOT NULL GROUP BY c, ano"""


def _death_count(name: str, predicate: str) -> str:
    return f"""WITH {DEATHS_CTE}
SELECT c AS codmunres, ano, CAST(count(*) FILTER (WHERE {predicate}) AS BIGINT) AS {name}
FROM d WHERE c IS NOT NULL GROUP BY c, ano"""


INFANT_DEATHS = _death_count("obitos_infantis", "age = 0")
MATERNAL_DEATHS = _death_count("obitos_maternos", "starts_with(cid3, 'O')")
PREMATURE_CHRONIC_DEATHS = _death_count("obitos_dcnt_30_69", _CHRONIC)
STRICT_CHRONIC_DEATHS = _death_count(
    "obitos_dcnt_30_69",
    "(age BETWEEN 30 AND 69 AND (starts_with(cid3, 'I') OR starts_with(cid3, 'C') OR starts_with(cid3, 'J4') OR starts_with(cid3, 'E1')))",
)
AVOIDABLE_DEATHS = _death_count("obitos_evitaveis", AVOIDABLE_PREDICATE)
UNASSISTED_DEATHS = _death_count("obitos_sem_assist", "ASSISTMED IN ('2', '9', '')")
ILL_DEFINED_DEATHS = _death_count("obitos_mal_definidos", "starts_with(cid3, 'R')")
YEARS_OF_LIFE_LOST = f"""WITH {DEATHS_CTE}
SELECT c AS codmunres, ano, CAST(sum(CASE WHEN age < 75 THEN 75 - age ELSE 0 END) AS DOUBLE) AS apvp
FROM d WHERE c IS NOT NULL GROUP BY c, ano"""

CLASSIFY_DEATHS = f"""WITH {DEATHS_CTE}
SELECT NUMERODO AS numerodo, cid3, age AS idade_anos,
  COALESCE(age = 0, false) AS infantil,
  COALESCE(starts_with(cid3, 'O'), false) AS materno,
  COALESCE({_CHRONIC}, false) AS dcnt,
  COALESCE({AVOIDABLE_PREDICATE}, false) AS evitavel,
  COALESCE(ASSISTMED IN ('2', '9', ''), false) AS sem_assist,
  COALESCE(starts_with(cid3, 'R'), false) AS mal_definido
FROM d"""

INGEST_DEATH_RECORDS = f"""WITH {DEATHS_CTE}
SELECT NUMERODO AS numerodo, c AS codmunres, CAST(ano AS INTEGER) AS ano, uf, DTOBITO AS dtobito,
  IDADE AS idade_raw, age AS idade_anos, SEXO AS sexo, CAUSABAS AS causabas, cid3, ASSISTMED AS assistmed
FROM d"""

INGEST_BIRTH_RECORDS = """SELECT NUMERODN AS numerodn, substr(CODMUNRES, 1, 6) AS codmunres, CAST(ano AS INTEGER) AS ano, uf,
  CONSULTAS AS consultas, PARTO AS parto, GESTACAO AS gestacao,
  COALESCE(PARTO = '2', false) AS cesarea,
  COALESCE(CONSULTAS IN ('1', '2'), false) AS prenatal_inadequado
FROM birth_records"""

INGEST_ADMISSION_RECORDS = f"""WITH x AS (
  SELECT *, upper(substr(DIAG_PRINC, 1, 3)) AS cid3 FROM admission_records
)
SELECT N_AIH AS n_aih, substr(MUNIC_RES, 1, 6) AS codmunres, CAST(ano AS INTEGER) AS ano, CAST(mes AS INTEGER) AS mes,
  uf, cid3, VAL_TOT AS val_tot, QT_DIARIAS AS dias,
  COALESCE({SENSITIVE_PREDICATE}, false) AS icsap,
  COALESCE({DIABETES_PREDICATE}, false) AS diabetes
FROM x"""

BIRTH_COUNTS = f"""WITH {BIRTHS_CTE}
SELECT c AS codmunres, ano, CAST(count(*) AS BIGINT) AS nascidos_vivos,
  CAST(count(*) FILTER (WHERE PARTO = '2') AS BIGINT) AS partos_cesareos,
  CAST(count(*) FILTER (WHERE CONSULTAS IN ('1', '2')) AS BIGINT) AS prenatal_inadequado
FROM b WHERE c IS NOT NULL GROUP BY c, ano"""

ADMISSION_COUNTS = f"""WITH {ADMISSIONS_CTE}
SELECT c AS codmunres, ano, CAST(count(*) AS BIGINT) AS internacoes_total,
  CAST(count(*) FILTER (WHERE {SENSITIVE_PREDICATE}) AS BIGINT) AS internacoes_icsap,
  CAST(count(*) FILTER (WHERE {DIABETES_PREDICATE}) AS BIGINT) AS internacoes_dm
FROM a WHERE c IS NOT NULL GROUP BY c, ano"""

ADMISSION_STAY_SUMMARY = f"""WITH {ADMISSIONS_CTE}
SELECT c AS codmunres, ano, CAST(count(*) AS BIGINT) AS internacoes,
  CAST(sum(COALESCE(TRY_CAST(QT_DIARIAS AS BIGINT), 0)) AS BIGINT) AS dias,
  CAST(round(sum(COALESCE(TRY_CAST(VAL_TOT AS DECIMAL(20, 4)), 0)), 2) AS DOUBLE) AS valor
FROM a WHERE c IS NOT NULL GROUP BY c, ano"""

_BEDS = """bd AS (
  SELECT substr(CODUFMUN, 1, 6) AS codmun,
    CAST(sum(COALESCE(TRUNC(TRY_CAST(QT_SUS AS DOUBLE)), 0)) AS DOUBLE) AS leitos_sus
  FROM bed_records WHERE ano = 2022 AND mes = 12 GROUP BY 1
)"""
_DOCS = """dc AS (
  SELECT substr(CODUFMUN, 1, 6) AS codmun, CAST(count(*) FILTER (starts_with(CBO, '225')) AS BIGINT) AS medicos
  FROM staff_records WHERE ano = 2022 AND mes = 12 GROUP BY 1
)"""

BEDS_BY_AREA = f"WITH {_BEDS} SELECT codmun, leitos_sus FROM bd"
PHYSICIANS_BY_AREA = f"WITH {_DOCS} SELECT codmun, medicos FROM dc WHERE medicos > 0"
DISTINCT_PHYSICIANS_BY_AREA = """SELECT substr(CODUFMUN, 1, 6) AS codmun, CAST(count(DISTINCT PROF_ID) AS BIGINT) AS medicos_distintos
FROM staff_records WHERE ano = 2022 AND mes = 12 AND starts_with(CBO, '225') GROUP BY 1"""

_CAPACITY = f"""{_BEDS}, {_DOCS}, cap AS (
  SELECT COALESCE(bd.codmun, dc.codmun) AS codmun,
    CASE WHEN bd.codmun IS NOT NULL THEN bd.leitos_sus WHEN (SELECT count(*) FROM bd) > 0 THEN 0.0 END AS leitos_sus,
    CASE WHEN dc.codmun IS NOT NULL THEN dc.medicos WHEN (SELECT count(*) FROM dc) > 0 THEN 0 END AS medicos
  FROM bd FULL OUTER JOIN dc ON bd.codmun = dc.codmun
)"""

CAPACITY_SNAPSHOT = f"WITH {_CAPACITY} SELECT codmun, CAST(leitos_sus AS DOUBLE) AS leitos_sus, CAST(medicos AS BIGINT) AS medicos FROM cap"

CAPACITY_DENSITY = f"""WITH {SPINE_CTE}, {_CAPACITY}
SELECT s.codmun, s.ano,
  CASE WHEN cap.codmun IS NOT NULL THEN cap.leitos_sus WHEN (SELECT count(leitos_sus) FROM cap) > 0 THEN 0.0 END / s.populacao * 1000 AS leitos_sus_inv,
  CASE WHEN cap.codmun IS NOT NULL THEN cap.medicos WHEN (SELECT count(medicos) FROM cap) > 0 THEN 0 END / s.populacao * 1000 AS medicos_inv
FROM spine s LEFT JOIN cap ON s.codmun = cap.codmun"""

VALID_POPULATION = f"""SELECT substr(D1C, 1, 6) AS codmun, CAST(ano AS INTEGER) AS ano, CAST({_VALUE} AS BIGINT) AS populacao
FROM population_estimates
WHERE ordem <> 0 AND length(substr(D1C, 1, 6)) = 6 AND {_VALUE} > 0"""

DEDUPE_CENSUS = f"""SELECT substr(D1C, 1, 6) AS codmun, 2022 AS ano, CAST(arg_min({_VALUE}, ordem) AS BIGINT) AS populacao
FROM census_counts
WHERE ordem <> 0 AND length(substr(D1C, 1, 6)) = 6 AND {_VALUE} > 0
GROUP BY 1"""

POPULATION_SPINE = f"WITH {SPINE_CTE} SELECT codmun, ano, populacao FROM spine"

POPULATION_PROXY_YEAR = f"""WITH {SPINE_CTE}, req AS (
  SELECT CAST(y AS INTEGER) AS ano FROM range(2016, 2025) t(y)
), present AS (SELECT DISTINCT ano FROM tabs),
pick AS (
  SELECT req.ano,
    CASE WHEN req.ano IN (SELECT ano FROM present) THEN req.ano
         WHEN abs(req.ano - 2021) <= abs(req.ano - 2022) THEN
              CASE WHEN 2021 IN (SELECT ano FROM present) THEN 2021 ELSE 2022 END
         ELSE CASE WHEN 2022 IN (SELECT ano FROM present) THEN 2022 ELSE 2021 END END AS fonte
  FROM req
)
SELECT t.codmun, pick.ano, CAST(t.populacao AS BIGINT) AS populacao
FROM pick JOIN tabs t ON t.ano = pick.fonte"""

FALLBACK_SPINE = """SELECT DISTINCT substr(CAST(id AS VARCHAR), 1, 6) AS codmun, CAST(y AS INTEGER) AS ano, CAST(NULL AS BIGINT) AS populacao
FROM localities, range(2016, 2023) t(y)"""

_STATES = (
    "11 RO, 12 AC, 13 AM, 14 RR, 15 PA, 16 AP, 17 TO, 21 MA, 22 PI, 23 CE, 24 RN, 25 PB, 26 PE, 27 AL, 28 SE, "
    "29 BA, 31 MG, 32 ES, 33 RJ, 35 SP, 41 PR, 42 SC, 43 RS, 50 MS, 51 MT, 52 GO, 53 DF"
)
_STATE_CASE = "CASE substr(codmun, 1, 2) " + " ".join(
    f"WHEN '{p.split()[0]}' THEN '{p.split()[1]}'" for p in _STATES.split(", ")
) + " ELSE '??' END"
_REGION_CASE = """CASE
  WHEN uf IN ('RO', 'AC', 'AM', 'RR', 'PA', 'AP', 'TO') THEN 'Norte'
  WHEN uf IN ('MA', 'PI', 'CE', 'RN', 'PB', 'PE', 'AL', 'SE', 'BA') THEN 'Nordeste'
  WHEN uf IN ('MG', 'ES', 'RJ', 'SP') THEN 'Sudeste'
  WHEN uf IN ('PR', 'SC', 'RS') THEN 'Sul'
  WHEN uf IN ('MS', 'MT', 'GO', 'DF') THEN 'Centro-Oeste'
  ELSE 'Desconhecida' END"""

LOCALITY_DIMENSION = f"""WITH l AS (
  SELECT substr(CAST(id AS VARCHAR), 1, 6) AS codmun, nome, microrregiao.mesorregiao.UF.sigla AS sigla FROM localities
), u AS (SELECT codmun, nome, COALESCE(sigla, {_STATE_CASE}) AS uf FROM l)
SELECT codmun, nome, uf, {_REGION_CASE} AS regiao FROM u"""

SEARCH_AREAS = f"""WITH l AS (
  SELECT substr(CAST(id AS VARCHAR), 1, 6) AS codmun, nome, microrregiao.mesorregiao.UF.sigla AS sigla FROM localities
), u AS (SELECT codmun, nome, COALESCE(sigla, {_STATE_CASE}) AS uf FROM l),
m AS (SELECT * FROM u WHERE contains(lower(nome || ' ' || uf), 'vila') ORDER BY codmun LIMIT 15)
SELECT CAST(row_number() OVER (ORDER BY codmun) AS INTEGER) AS rank, codmun, nome, uf FROM m"""

_FEATURE_CODE = "substr(COALESCE(NULLIF(codarea, ''), NULLIF(CD_MUN, '')), 1, 6)"

BOUNDARY_FEATURES = f"""SELECT {_FEATURE_CODE} AS codmun, uf, geometry_type,
  CASE WHEN coordinates IS NULL THEN NULL
    WHEN geometry_type = 'MultiPolygon' THEN list_transform(CAST(coordinates AS DECIMAL(18, 6)[][][][]),
         lambda p: list_transform(p, lambda r: list_transform(r, lambda pt: list_transform(pt, lambda v: CAST(round(v, 4) AS DOUBLE)))))
    WHEN geometry_type = 'Polygon' THEN [list_transform(CAST(coordinates AS DECIMAL(18, 6)[][][]),
         lambda r: list_transform(r, lambda pt: list_transform(pt, lambda v: CAST(round(v, 4) AS DOUBLE))))]
  END AS coordinates
FROM boundaries"""

STATE_BOUNDS = """WITH pts AS (
  SELECT uf, unnest(flatten(flatten(CASE geometry_type
      WHEN 'MultiPolygon' THEN CAST(coordinates AS DOUBLE[][][][])
      WHEN 'Polygon' THEN [CAST(coordinates AS DOUBLE[][][])] END))) AS pt
  FROM boundaries WHERE coordinates IS NOT NULL
)
SELECT uf, min(pt[1]) AS min_lon, min(pt[2]) AS min_lat, max(pt[1]) AS max_lon, max(pt[2]) AS max_lat
FROM pts WHERE len(pt) >= 2 GROUP BY uf"""

LATE_REGISTRATIONS = """WITH e AS (
  SELECT 'obito' AS fonte, ano, uf, TRY_CAST(right(DTOBITO, 4) AS INTEGER) AS y FROM death_records
  UNION ALL
  SELECT 'nascimento', ano, uf, TRY_CAST(right(DTNASC, 4) AS INTEGER) FROM birth_records
)
SELECT fonte, CAST(ano AS INTEGER) AS ano, uf, CAST(count(y) AS BIGINT) AS n,
  CAST(count(*) FILTER (WHERE y < ano) AS BIGINT) AS atrasados, CAST(count(*) FILTER (WHERE y IS NULL) AS BIGINT) AS nulos
FROM e GROUP BY fonte, ano, uf"""

_COUNTS = f"""{DEATHS_CTE}, {BIRTHS_CTE}, {ADMISSIONS_CTE},
dm AS (
  SELECT c, ano, count(*) AS obitos_total,
    count(*) FILTER (WHERE age = 0) AS obitos_infantis,
    count(*) FILTER (WHERE starts_with(cid3, 'O')) AS obitos_maternos,
    count(*) FILTER (WHERE {_CHRONIC}) AS obitos_dcnt_30_69,
    count(*) FILTER (WHERE {AVOIDABLE_PREDICATE}) AS obitos_evitaveis,
    count(*) FILTER (WHERE ASSISTMED IN ('2', '9', '')) AS obitos_sem_assist,
    count(*) FILTER (WHERE starts_with(cid3, 'R')) AS obitos_mal_definidos,
    sum(CASE WHEN age < 75 THEN 75 - age ELSE 0 END) AS apvp
  FROM d WHERE c IS NOT NULL GROUP BY c, ano
), bm AS (
  SELECT c, ano, count(*) AS nascidos_vivos, count(*) FILTER (WHERE PARTO = '2') AS partos_cesareos,
    count(*) FILTER (WHERE CONSULTAS IN ('1', '2')) AS prenatal_inadequado
  FROM b WHERE c IS NOT NULL GROUP BY c, ano
), am AS (
  SELECT c, ano, count(*) AS internacoes_total, count(*) FILTER (WHERE {SENSITIVE_PREDICATE}) AS internacoes_icsap,
    count(*) FILTER (WHERE {DIABETES_PREDICATE}) AS internacoes_dm
  FROM a WHERE c IS NOT NULL GROUP BY c, ano
), p AS (
  SELECT s.codmun, s.ano, s.populacao,
    CAST(COALESCE(dm.obitos_total, 0) AS DOUBLE) AS obitos_total,
    CAST(COALESCE(dm.obitos_infantis, 0) AS DOUBLE) AS obitos_infantis,
    CAST(COALESCE(dm.obitos_maternos, 0) AS DOUBLE) AS obitos_maternos,
    CAST(COALESCE(dm.obitos_dcnt_30_69, 0) AS DOUBLE) AS obitos_dcnt_30_69,
    CAST(COALESCE(dm.obitos_evitaveis, 0) AS DOUBLE) AS obitos_evitaveis,
    CAST(COALESCE(dm.obitos_sem_assist, 0) AS DOUBLE) AS obitos_sem_assist,
    CAST(COALESCE(dm.obitos_mal_definidos, 0) AS DOUBLE) AS obitos_mal_definidos,
    CAST(COALESCE(dm.apvp, 0) AS DOUBLE) AS apvp,
    CAST(COALESCE(bm.nascidos_vivos, 0) AS DOUBLE) AS nascidos_vivos,
    CAST(COALESCE(bm.partos_cesareos, 0) AS DOUBLE) AS partos_cesareos,
    CAST(COALESCE(bm.prenatal_inadequado, 0) AS DOUBLE) AS prenatal_inadequado,
    CAST(COALESCE(am.internacoes_total, 0) AS DOUBLE) AS internacoes_total,
    CAST(COALESCE(am.internacoes_icsap, 0) AS DOUBLE) AS internacoes_icsap,
    CAST(COALESCE(am.internacoes_dm, 0) AS DOUBLE) AS internacoes_dm
  FROM spine s
  LEFT JOIN dm ON dm.c = s.codmun AND dm.ano = s.ano
  LEFT JOIN bm ON bm.c = s.codmun AND bm.ano = s.ano
  LEFT JOIN am ON am.c = s.codmun AND am.ano = s.ano
)"""


def _rate(num: str, den: str, scale: str = "") -> str:
    return f"{num} / NULLIF({den}, 0){scale}"


def _panel_query(*cols: str) -> str:
    return f"WITH {SPINE_CTE}, {_COUNTS}\nSELECT codmun, ano, {', '.join(cols)} FROM p"


JOIN_SPINE = f"""WITH {SPINE_CTE}, {_COUNTS}
SELECT codmun, ano, populacao, CAST(obitos_total AS BIGINT) AS obitos_total,
  CAST(nascidos_vivos AS BIGINT) AS nascidos_vivos, CAST(internacoes_total AS BIGINT) AS internacoes_total
FROM p"""

INFANT_MORTALITY_RATE = _panel_query(_rate("obitos_infantis", "nascidos_vivos", " * 1000") + " AS tmi")
MATERNAL_MORTALITY_RATIO = _panel_query(_rate("obitos_maternos", "nascidos_vivos", " * 100000") + " AS rmm")
LIFE_YEARS_LOST_RATE = _panel_query(_rate("apvp", "populacao", " * 1000") + " AS apvp_taxa")
PREMATURE_CHRONIC_RATE = _panel_query(_rate("obitos_dcnt_30_69", "populacao * CAST(0.45 AS DOUBLE)", " * 100000") + " AS mort_prematura_dcnt")
AVOIDABLE_DEATH_SHARE = _panel_query(_rate("obitos_evitaveis", "obitos_total") + " AS proporcao_obitos_evitaveis")
DEATH_QUALITY_SHARES = _panel_query(
    _rate("obitos_sem_assist", "obitos_total") + " AS obitos_sem_assistencia",
    _rate("obitos_mal_definidos", "obitos_total") + " AS flag_mal_definidos",
)
BIRTH_CARE_SHARES = _panel_query(
    _rate("partos_cesareos", "nascidos_vivos") + " AS taxa_cesareas_sus",
    _rate("prenatal_inadequado", "nascidos_vivos") + " AS prenatal_inadequado",
)
ADMISSION_RATES = _panel_query(
    _rate("internacoes_icsap", "populacao", " * 10000") + " AS taxa_icsap",
    _rate("internacoes_dm", "populacao", " * 10000") + " AS internacao_dm",
)
PLACEHOLDER_INDICATORS = f"""WITH {SPINE_CTE}
SELECT codmun, ano, CAST(NULL AS DOUBLE) AS cobertura_esf_inv, CAST(NULL AS DOUBLE) AS cobertura_acs_inv,
  CAST(NULL AS DOUBLE) AS distancia_hospital FROM spine"""

RULE_TYPOLOGY = f"""WITH {SPINE_CTE}, r AS (
  SELECT *, CASE substr(codmun, 1, 1) WHEN '1' THEN 'Norte' WHEN '2' THEN 'Nordeste' WHEN '3' THEN 'Sudeste'
    WHEN '4' THEN 'Sul' WHEN '5' THEN 'Centro-Oeste' END AS regiao FROM spine
)
SELECT codmun, ano, populacao, CAST(CASE
  WHEN populacao > 500000 THEN 0
  WHEN populacao > 100000 THEN 1
  WHEN populacao < 20000 AND regiao IN ('Norte', 'Nordeste') THEN 3
  WHEN populacao < 20000 AND regiao IN ('Sul', 'Sudeste') THEN 2
  WHEN populacao < 50000 THEN 4
  ELSE 5 END AS INTEGER) AS tipo
FROM r"""


def _reconciled(label: str, table: str, residence: str) -> str:
    return f"""SELECT '{label}' AS fonte, e.ano, uf, count(*) AS linhas,
  count(*) FILTER (s.codmun IS NOT NULL) AS contadas,
  count(*) FILTER (s.codmun IS NULL AND c IS NULL) AS sem_codigo,
  count(*) FILTER (s.codmun IS NULL AND ends_with(c, '0000')) AS municipio_ignorado,
  count(*) FILTER (s.codmun IS NULL AND NOT ends_with(c, '0000')) AS sem_populacao,
  count(*) - count(DISTINCT whole) AS copias
FROM (SELECT ano, uf, substr({residence}, 1, 6) AS c, {table}::VARCHAR AS whole FROM {table}) e
LEFT JOIN (SELECT DISTINCT codmun, ano FROM spine) s ON s.codmun = e.c AND s.ano = e.ano GROUP BY ALL"""


EVENT_RECONCILIATION = f"WITH {SPINE_CTE} " + " UNION ALL ".join(
    _reconciled(*of) for of in (("obito", "death_records", "CODMUNRES"), ("nascimento", "birth_records", "CODMUNRES"), ("internacao", "admission_records", "MUNIC_RES"))
)
