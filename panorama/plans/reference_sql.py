"""Reference SQL for the panel and feature-table queries, as an independent check.

Each constant is one SQL statement (DuckDB dialect) over the raw tables
registered as views under their own names (``payments_old``, ``gdp``, ...),
written straight from the definition of what the query returns. The tests run
them in DuckDB and compare with the Spark jobs of the same name.
"""

from __future__ import annotations

from panorama.functions.expressions import WHITESPACE

_WS = WHITESPACE.replace("'", "''")


def _int_text(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"


def _num_text(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST({x} AS DOUBLE) END"
    )


def _blank_to_null(x: str) -> str:
    return f"NULLIF(trim(CAST({x} AS VARCHAR), '{_WS}'), '')"


def _typed_payments(table: str) -> str:
    return f"""
    SELECT CAST(id_municipio AS VARCHAR) AS id_municipio,
           CAST(COALESCE(ano_referencia, ano_competencia) AS BIGINT) AS ano,
           CAST(COALESCE(mes_referencia, mes_competencia) AS BIGINT) AS mes,
           {_blank_to_null('cpf_favorecido')} AS cpf_favorecido,
           {_blank_to_null('nis_favorecido')} AS nis_favorecido,
           CAST(valor_parcela AS DOUBLE) AS valor_parcela
    FROM {table}"""


_TEXT_PAYMENTS = f"""
    SELECT CAST(id_municipio AS VARCHAR) AS id_municipio,
           {_int_text('COALESCE(ano_referencia, ano_competencia)')} AS ano,
           {_int_text('COALESCE(mes_referencia, mes_competencia)')} AS mes,
           {_blank_to_null('cpf_favorecido')} AS cpf_favorecido,
           {_blank_to_null('nis_favorecido')} AS nis_favorecido,
           {_num_text('valor_parcela')} AS valor_parcela
    FROM payments_old"""

UNION_PAYMENTS_SQL = (
    _TEXT_PAYMENTS
    + "\n    UNION ALL"
    + _typed_payments("payments_new")
    + "\n    UNION ALL"
    + _typed_payments("payments_bpc")
)

BENEFICIARY_PAYMENTS_SQL = f"""
SELECT id_municipio, ano, mes, COALESCE(cpf_favorecido, nis_favorecido) AS beneficiario_id,
       valor_parcela AS valor_pago
FROM ({UNION_PAYMENTS_SQL}) u
WHERE id_municipio IS NOT NULL AND ano IS NOT NULL AND mes BETWEEN 1 AND 12
  AND COALESCE(cpf_favorecido, nis_favorecido) IS NOT NULL
"""

BENEFITS_MONTHLY_SQL = f"""
SELECT id_municipio, ano, mes,
       CAST(COUNT(DISTINCT beneficiario_id) AS BIGINT) AS quantidade_beneficiarios,
       SUM(valor_pago) AS valor_pago
FROM ({BENEFICIARY_PAYMENTS_SQL}) b
GROUP BY id_municipio, ano, mes
"""

def _programme_rows(table: str, programme: str, text: bool) -> str:
    body = _TEXT_PAYMENTS if text else _typed_payments(table)
    return f"""
    SELECT id_municipio, ano, mes, '{programme}' AS programa,
           COALESCE(cpf_favorecido, nis_favorecido) AS beneficiario_id, valor_parcela AS valor_pago
    FROM ({body}) p
    WHERE id_municipio IS NOT NULL AND ano IS NOT NULL AND mes BETWEEN 1 AND 12
      AND COALESCE(cpf_favorecido, nis_favorecido) IS NOT NULL"""


PAYMENTS_BY_PROGRAMME_SQL = f"""
SELECT id_municipio, ano, mes, programa,
       CAST(COUNT(DISTINCT beneficiario_id) AS BIGINT) AS quantidade_beneficiarios,
       SUM(valor_pago) AS valor_pago
FROM ({_programme_rows('payments_old', 'bolsa_familia_antigo', True)}
      UNION ALL {_programme_rows('payments_new', 'novo_bolsa_familia', False)}
      UNION ALL {_programme_rows('payments_bpc', 'bpc', False)}) r
GROUP BY id_municipio, ano, mes, programa
"""

EMPLOYMENT_MONTHLY_SQL = """
SELECT CAST(id_municipio AS VARCHAR) AS id_municipio, CAST(ano AS BIGINT) AS ano,
       CAST(mes AS BIGINT) AS mes,
       CAST(SUM(saldo_movimentacao) AS BIGINT) AS saldo_emprego,
       AVG(CAST(salario_mensal AS DOUBLE)) AS media_salario_mensal
FROM employment
WHERE id_municipio IS NOT NULL AND ano IS NOT NULL AND mes BETWEEN 1 AND 12
GROUP BY 1, 2, 3
"""

GDP_PER_CAPITA_SQL = """
SELECT g.id_municipio, CAST(g.ano AS BIGINT) AS ano,
       CAST(g.pib AS DOUBLE) / NULLIF(CAST(p.populacao AS DOUBLE), 0) AS pib_per_capita
FROM gdp g LEFT JOIN population p ON g.id_municipio = p.id_municipio AND g.ano = p.ano
"""

GINI_BY_STATE_SQL = """
SELECT CASE WHEN id_uf IS NULL THEN NULL
            ELSE substr(lpad(CAST(CAST(id_uf AS BIGINT) AS VARCHAR), 2, '0'), 1, 2) END AS id_uf,
       CAST(ano AS BIGINT) AS ano, CAST(gini_pib AS DOUBLE) AS indice_gini
FROM gini
"""

ECONOMY_ANNUAL_SQL = f"""
SELECT c.id_municipio, c.ano, MAX(c.pib_per_capita) AS pib_per_capita,
       MAX(s.indice_gini) AS indice_gini
FROM ({GDP_PER_CAPITA_SQL}) c
LEFT JOIN ({GINI_BY_STATE_SQL}) s ON s.id_uf = substr(c.id_municipio, 1, 2) AND s.ano = c.ano
WHERE c.id_municipio IS NOT NULL AND c.ano IS NOT NULL
GROUP BY c.id_municipio, c.ano
"""

POPULATION_PANEL_SQL = """
SELECT id_municipio, CAST(ano AS BIGINT) AS ano, CAST(12 AS BIGINT) AS mes,
       MAX(CAST(populacao AS DOUBLE)) AS populacao
FROM population
WHERE id_municipio IS NOT NULL AND ano IS NOT NULL
GROUP BY id_municipio, ano
"""

EDUCATION_SCORES_SQL = """
SELECT p.id_municipio, p.sigla_uf, CAST(p.ano AS BIGINT) AS ano,
       CAST(p.proficiencia AS DOUBLE) AS proficiencia_media,
       CAST(l.taxa_alfabetizacao AS DOUBLE) AS taxa_alfabetizacao
FROM proficiency p LEFT JOIN literacy l ON p.sigla_uf = l.sigla_uf AND p.ano = l.ano
"""

EDUCATION_ANNUAL_SQL = f"""
SELECT id_municipio, ano, AVG(proficiencia_media) AS proficiencia_media,
       MAX(taxa_alfabetizacao) AS taxa_alfabetizacao
FROM ({EDUCATION_SCORES_SQL}) e
WHERE id_municipio IS NOT NULL AND ano IS NOT NULL
GROUP BY id_municipio, ano
"""

MONTHLY_BOUNDS_SQL = f"""
SELECT 'benefits' AS panel, MIN(make_date(ano, mes, 1)) AS min_periodo,
       MAX(make_date(ano, mes, 1)) AS max_periodo FROM ({BENEFITS_MONTHLY_SQL}) b
UNION ALL
SELECT 'employment', MIN(make_date(ano, mes, 1)), MAX(make_date(ano, mes, 1))
FROM ({EMPLOYMENT_MONTHLY_SQL}) e
UNION ALL
SELECT 'population', MIN(make_date(ano, mes, 1)), MAX(make_date(ano, mes, 1))
FROM ({POPULATION_PANEL_SQL}) p
"""

ANNUAL_BOUNDS_SQL = f"""
SELECT 'economy' AS panel, MIN(ano) AS min_ano, MAX(ano) AS max_ano FROM ({ECONOMY_ANNUAL_SQL}) e
UNION ALL
SELECT 'education', MIN(ano), MAX(ano) FROM ({EDUCATION_ANNUAL_SQL}) d
"""

COMMON_WINDOW_SQL = f"""
WITH m AS (SELECT MAX(min_periodo) AS lo, MIN(max_periodo) AS hi FROM ({MONTHLY_BOUNDS_SQL}) x),
     a AS (SELECT MAX(min_ano) AS lo, MIN(max_ano) AS hi FROM ({ANNUAL_BOUNDS_SQL}) y)
SELECT CASE WHEN m.lo IS NULL OR a.lo IS NULL THEN NULL
            ELSE greatest(m.lo, make_date(a.lo, 1, 1)) END AS data_inicio,
       CASE WHEN m.hi IS NULL OR a.hi IS NULL THEN NULL
            ELSE least(m.hi, make_date(a.hi, 12, 1)) END AS data_fim
FROM m, a
"""

COMMON_KEYS_SQL = f"""
SELECT b.id_municipio, b.ano, b.mes FROM ({BENEFITS_MONTHLY_SQL}) b
WHERE EXISTS (SELECT 1 FROM ({EMPLOYMENT_MONTHLY_SQL}) e
              WHERE e.id_municipio = b.id_municipio AND e.ano = b.ano AND e.mes = b.mes)
  AND EXISTS (SELECT 1 FROM ({POPULATION_PANEL_SQL}) p
              WHERE p.id_municipio = b.id_municipio AND p.ano = b.ano AND p.mes = b.mes)
"""

MONTHLY_PANEL_SQL = f"""
SELECT b.id_municipio, b.ano, b.mes, b.quantidade_beneficiarios, b.valor_pago,
       e.saldo_emprego, e.media_salario_mensal, p.populacao
FROM ({BENEFITS_MONTHLY_SQL}) b
JOIN ({EMPLOYMENT_MONTHLY_SQL}) e USING (id_municipio, ano, mes)
JOIN ({POPULATION_PANEL_SQL}) p USING (id_municipio, ano, mes)
"""

ANNUAL_JOIN_SQL = f"""
SELECT m.id_municipio, m.ano, m.mes, m.quantidade_beneficiarios, m.valor_pago,
       m.saldo_emprego, m.media_salario_mensal, m.populacao,
       c.pib_per_capita, c.indice_gini, d.proficiencia_media, d.taxa_alfabetizacao
FROM ({MONTHLY_PANEL_SQL}) m
JOIN ({ECONOMY_ANNUAL_SQL}) c USING (id_municipio, ano)
JOIN ({EDUCATION_ANNUAL_SQL}) d USING (id_municipio, ano)
"""

WINDOW_JOIN_SQL = f"""
SELECT j.id_municipio, j.ano, j.mes, make_date(j.ano, j.mes, 1) AS data_referencia,
       j.quantidade_beneficiarios, j.valor_pago, j.saldo_emprego, j.media_salario_mensal,
       j.populacao, j.pib_per_capita, j.indice_gini, j.proficiencia_media, j.taxa_alfabetizacao
FROM ({ANNUAL_JOIN_SQL}) j, ({COMMON_WINDOW_SQL}) w
WHERE make_date(j.ano, j.mes, 1) BETWEEN w.data_inicio AND w.data_fim
"""

BENEFITS_PER_1000_SQL = f"""
SELECT b.id_municipio, b.ano, b.mes, b.quantidade_beneficiarios, p.populacao,
       CAST(b.quantidade_beneficiarios AS DOUBLE) * 1000.0 / NULLIF(p.populacao, 0)
           AS beneficiarios_por_1000_habitantes
FROM ({BENEFITS_MONTHLY_SQL}) b JOIN ({POPULATION_PANEL_SQL}) p USING (id_municipio, ano, mes)
"""

# The stamp every checked build uses: 2025-01-01 00:00:00 UTC.
_STAMP = "CAST(TIMESTAMPTZ '2025-01-01 00:00:00+00' AS TIMESTAMP)"

FEATURE_TABLE_SQL = f"""
SELECT w.id_municipio, w.ano, w.mes, w.data_referencia, w.quantidade_beneficiarios,
       w.valor_pago, w.saldo_emprego, w.media_salario_mensal, w.pib_per_capita,
       w.indice_gini, w.populacao,
       CAST(w.quantidade_beneficiarios AS DOUBLE) * 1000.0 / NULLIF(w.populacao, 0)
           AS beneficiarios_por_1000_habitantes,
       w.proficiencia_media, w.taxa_alfabetizacao, {_STAMP} AS atualizado_em
FROM ({WINDOW_JOIN_SQL}) w
"""

FEATURE_TABLE_YEAR_GRAIN_SQL = f"""
SELECT b.id_municipio, b.ano, b.mes, make_date(b.ano, b.mes, 1) AS data_referencia,
       b.quantidade_beneficiarios, b.valor_pago, e.saldo_emprego, e.media_salario_mensal,
       c.pib_per_capita, c.indice_gini, p.populacao,
       CAST(b.quantidade_beneficiarios AS DOUBLE) * 1000.0 / NULLIF(p.populacao, 0)
           AS beneficiarios_por_1000_habitantes,
       d.proficiencia_media, d.taxa_alfabetizacao, {_STAMP} AS atualizado_em
FROM ({BENEFITS_MONTHLY_SQL}) b
JOIN ({EMPLOYMENT_MONTHLY_SQL}) e USING (id_municipio, ano, mes)
JOIN ({POPULATION_PANEL_SQL}) p ON p.id_municipio = b.id_municipio AND p.ano = b.ano
JOIN ({ECONOMY_ANNUAL_SQL}) c ON c.id_municipio = b.id_municipio AND c.ano = b.ano
JOIN ({EDUCATION_ANNUAL_SQL}) d ON d.id_municipio = b.id_municipio AND d.ano = b.ano
"""

LOOKBACK_FILTER_SQL = f"""
SELECT * FROM ({FEATURE_TABLE_SQL}) f
WHERE data_referencia >= CAST(DATE '2025-01-10' - INTERVAL 14 MONTH AS DATE)
"""

ROW_COUNT_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS total_linhas, COUNT(*) = 0 AS vazio FROM ({FEATURE_TABLE_SQL}) f
"""

_PAYMENT_VALID = (
    "id_municipio IS NOT NULL AND ano IS NOT NULL AND mes BETWEEN 1 AND 12 "
    "AND COALESCE(cpf_favorecido, nis_favorecido) IS NOT NULL"
)

SOURCE_KEY_REJECTS_SQL = f"""
WITH counts AS (
  SELECT 'payments_old' AS tabela, COUNT(*) AS total, COUNT(*) FILTER ({_PAYMENT_VALID}) AS ok
  FROM ({_TEXT_PAYMENTS}) t
  UNION ALL
  SELECT 'payments_new', COUNT(*), COUNT(*) FILTER ({_PAYMENT_VALID})
  FROM ({_typed_payments('payments_new')}) t
  UNION ALL
  SELECT 'payments_bpc', COUNT(*), COUNT(*) FILTER ({_PAYMENT_VALID})
  FROM ({_typed_payments('payments_bpc')}) t
  UNION ALL
  SELECT 'employment', COUNT(*), COUNT(*) FILTER (id_municipio IS NOT NULL AND ano IS NOT NULL
                                                 AND mes BETWEEN 1 AND 12) FROM employment
  UNION ALL
  SELECT 'gdp', COUNT(*), COUNT(*) FILTER (id_municipio IS NOT NULL AND ano IS NOT NULL) FROM gdp
  UNION ALL
  SELECT 'population', COUNT(*), COUNT(*) FILTER (id_municipio IS NOT NULL AND ano IS NOT NULL)
  FROM population
  UNION ALL
  SELECT 'gini', COUNT(*), COUNT(*) FROM gini
  UNION ALL
  SELECT 'proficiency', COUNT(*), COUNT(*) FILTER (id_municipio IS NOT NULL AND ano IS NOT NULL)
  FROM proficiency
  UNION ALL
  SELECT 'literacy', COUNT(*), COUNT(*) FROM literacy
)
SELECT tabela, CAST(total AS BIGINT) AS total_linhas, CAST(ok AS BIGINT) AS linhas_validas,
       CAST(total - ok AS BIGINT) AS linhas_descartadas
FROM counts
"""


# --- audits -----------------------------------------------------------------------

# Columns of the tables the audits are checked on: (name, is text).
FEATURE_TABLE_COLUMNS = [
    ("id_municipio", True),
    ("ano", False),
    ("mes", False),
    ("data_referencia", False),
    ("quantidade_beneficiarios", False),
    ("valor_pago", False),
    ("saldo_emprego", False),
    ("media_salario_mensal", False),
    ("pib_per_capita", False),
    ("indice_gini", False),
    ("populacao", False),
    ("beneficiarios_por_1000_habitantes", False),
    ("proficiencia_media", False),
    ("taxa_alfabetizacao", False),
    ("atualizado_em", False),
]

_PAYMENT_COLUMNS = [
    "id_municipio",
    "sigla_uf",
    "ano_referencia",
    "mes_referencia",
    "ano_competencia",
    "mes_competencia",
    "cpf_favorecido",
    "nis_favorecido",
    "valor_parcela",
]
_PAYMENT_TEXT = {"id_municipio", "sigla_uf", "cpf_favorecido", "nis_favorecido"}

SOURCE_TABLE_COLUMNS = {
    "payments_old": [(c, True) for c in _PAYMENT_COLUMNS],
    "payments_new": [(c, c in _PAYMENT_TEXT) for c in _PAYMENT_COLUMNS],
    "payments_bpc": [(c, c in _PAYMENT_TEXT) for c in _PAYMENT_COLUMNS],
    "employment": [
        ("id_municipio", True),
        ("ano", False),
        ("mes", False),
        ("sigla_uf", True),
        ("saldo_movimentacao", False),
        ("salario_mensal", False),
        ("cbo_2002", True),
        ("indicador_fora_prazo", False),
    ],
    "gdp": [("id_municipio", True), ("ano", False), ("pib", False)],
    "population": [("id_municipio", True), ("ano", False), ("populacao", False)],
    "gini": [("id_uf", False), ("ano", False), ("gini_pib", False)],
    "proficiency": [
        ("id_municipio", True),
        ("sigla_uf", True),
        ("ano", False),
        ("rede", True),
        ("serie", False),
        ("disciplina", True),
        ("proficiencia", False),
    ],
    "literacy": [("sigla_uf", True), ("ano", False), ("taxa_alfabetizacao", False)],
}

_AUDIT_NAMES = {
    "null": ("qtd_nulls", "percentual_nulls"),
    "blank": ("qtd_vazios", "percentual_vazios"),
    "missing": ("qtd_ausentes", "percentual_ausentes"),
}


def audit_sql(kind: str, relation: str, columns: list[tuple[str, bool]], top_n: int = 30) -> str:
    """One audit over ``relation`` (a table name or a parenthesised query)."""
    count_name, pct_name = _AUDIT_NAMES[kind]
    blank = "trim({c}, '" + _WS + "') = ''"
    parts = []
    for name, is_text in columns:
        c = f'"{name}"'
        if kind == "null":
            pred = f"{c} IS NULL"
        elif kind == "blank":
            if not is_text:
                continue
            pred = f"{c} IS NOT NULL AND " + blank.format(c=c)
        else:
            pred = f"{c} IS NULL" + (" OR " + blank.format(c=c) if is_text else "")
        parts.append(
            f"SELECT '{name}' AS coluna, COUNT(*) FILTER ({pred}) AS n, "
            f"COUNT(*) AS total FROM {relation} r"
        )
    if not parts:
        return (
            f"SELECT CAST(NULL AS VARCHAR) AS coluna, CAST(NULL AS BIGINT) AS {count_name}, "
            f"CAST(NULL AS BIGINT) AS total_linhas, CAST(NULL AS DOUBLE) AS {pct_name} WHERE false"
        )
    keep = "" if kind == "missing" else "WHERE n > 0"
    return f"""
SELECT coluna, CAST(n AS BIGINT) AS {count_name}, CAST(total AS BIGINT) AS total_linhas,
       round_even(pct * 100, 0) / 100 AS {pct_name}
FROM (SELECT coluna, n, total, CAST(n AS DOUBLE) / NULLIF(total, 0) * 100 AS pct
      FROM ({' UNION ALL '.join(parts)}) u {keep}) s
ORDER BY pct DESC NULLS LAST, n DESC, coluna
LIMIT {top_n}
"""


def sources_audit_sql(kind: str) -> str:
    """One audit per source table, stacked with a ``tabela`` column."""
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS tabela, * FROM ({audit_sql(kind, table, cols)}) a_{table}"
        for table, cols in SOURCE_TABLE_COLUMNS.items()
    )


NULL_AUDIT_SQL = audit_sql("null", f"({FEATURE_TABLE_SQL})", FEATURE_TABLE_COLUMNS)
BLANK_AUDIT_SQL = audit_sql("blank", f"({FEATURE_TABLE_SQL})", FEATURE_TABLE_COLUMNS)
MISSING_AUDIT_SQL = audit_sql("missing", f"({FEATURE_TABLE_SQL})", FEATURE_TABLE_COLUMNS)
NULL_AUDIT_SOURCES_SQL = sources_audit_sql("null")
BLANK_AUDIT_SOURCES_SQL = sources_audit_sql("blank")
MISSING_AUDIT_SOURCES_SQL = sources_audit_sql("missing")


# --- medians and cleaning -----------------------------------------------------------

_MEASURES = [
    ("quantidade_beneficiarios", "BIGINT"),
    ("valor_pago", "DOUBLE"),
    ("saldo_emprego", "BIGINT"),
    ("media_salario_mensal", "DOUBLE"),
    ("pib_per_capita", "DOUBLE"),
    ("indice_gini", "DOUBLE"),
    ("populacao", "DOUBLE"),
    ("beneficiarios_por_1000_habitantes", "DOUBLE"),
    ("proficiencia_media", "DOUBLE"),
    ("taxa_alfabetizacao", "DOUBLE"),
]

_EXACT_MEDIANS = (
    "SELECT "
    + ", ".join(f"quantile_disc({c}, 0.5) AS {c}" for c, _ in _MEASURES)
    + f" FROM ({FEATURE_TABLE_SQL}) f"
)

COLUMN_MEDIANS_EXACT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS coluna, CAST({c} AS DOUBLE) AS mediana FROM ({_EXACT_MEDIANS}) m"
    for c, _ in _MEASURES
)

_FILLED = {c: f"COALESCE(f.{c}, CAST(m.{c} AS {t})) AS {c}" for c, t in _MEASURES}

CLEAN_TABLE_EXACT_MEDIAN_SQL = f"""
SELECT f.id_municipio, f.ano, f.mes, f.data_referencia,
       {', '.join(_FILLED[c] for c, _ in _MEASURES[:4])},
       {_FILLED['pib_per_capita']}, {_FILLED['indice_gini']}, {_FILLED['populacao']},
       {_FILLED['beneficiarios_por_1000_habitantes']}, {_FILLED['proficiencia_media']},
       {_FILLED['taxa_alfabetizacao']}, f.atualizado_em
FROM ({FEATURE_TABLE_SQL}) f, ({_EXACT_MEDIANS}) m
WHERE f.id_municipio IS NOT NULL AND f.ano IS NOT NULL AND f.mes BETWEEN 1 AND 12
"""

MISSING_AUDIT_CLEAN_TABLE_SQL = audit_sql(
    "missing", f"({CLEAN_TABLE_EXACT_MEDIAN_SQL})", FEATURE_TABLE_COLUMNS
)

CATALOG_SCAN_SQL = "SELECT * FROM payments_new"


# Exact repeated rows per source table: a group of c identical rows adds c - 1.
EXACT_REPEATS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS tabela, CAST(COALESCE(SUM(c), 0) AS BIGINT) AS total_linhas,
       CAST(COALESCE(SUM(c - 1), 0) AS BIGINT) AS linhas_repetidas,
       CAST(COUNT(*) FILTER (c > 1) AS BIGINT) AS grupos_repetidos,
       CAST(COALESCE(MAX(c), 0) AS BIGINT) AS maior_grupo
FROM (SELECT COUNT(*) AS c FROM {table} GROUP BY ALL_COLUMNS) g"""
    .replace("ALL_COLUMNS", ", ".join(f'"{c}"' for c, _ in cols))
    for table, cols in SOURCE_TABLE_COLUMNS.items()
)

LATE_DECLARATIONS_SQL = """
SELECT CAST(ano AS BIGINT) AS ano, CAST(mes AS BIGINT) AS mes, COUNT(*) AS total_linhas,
       COUNT(*) FILTER (WHERE indicador_fora_prazo = 1) AS linhas_fora_prazo,
       CAST(SUM(saldo_movimentacao) FILTER (WHERE indicador_fora_prazo = 1) AS BIGINT)
           AS saldo_fora_prazo,
       COUNT(*) FILTER (WHERE indicador_fora_prazo = 1) * 100.0::DOUBLE / COUNT(*)
           AS percentual_fora_prazo
FROM employment
WHERE id_municipio IS NOT NULL AND ano IS NOT NULL AND mes BETWEEN 1 AND 12
GROUP BY 1, 2
"""


def _accrual_rows(table: str, text: bool) -> str:
    periods = ["ano_referencia", "mes_referencia", "ano_competencia", "mes_competencia"]
    columns = ", ".join(f"{_int_text(c) if text else c} AS {c}" for c in periods)
    amount = _num_text("valor_parcela") if text else "valor_parcela"
    return f"SELECT '{table}' AS tabela, {columns}, {amount} AS valor FROM {table}"


PAYMENT_DELAY_SQL = f"""
SELECT tabela, ano_referencia AS ano, mes_referencia AS mes,
       (ano_referencia - ano_competencia) * 12 + mes_referencia - mes_competencia AS meses_atraso,
       COUNT(*) AS linhas, SUM(valor) AS valor_pago
FROM ({_accrual_rows('payments_old', True)}
      UNION ALL {_accrual_rows('payments_new', False)}
      UNION ALL {_accrual_rows('payments_bpc', False)}) r
WHERE ano_referencia IS NOT NULL AND ano_competencia IS NOT NULL
  AND mes_referencia BETWEEN 1 AND 12 AND mes_competencia BETWEEN 1 AND 12
GROUP BY ALL
"""

LATE_PAYMENTS_SQL = """
WITH loads AS (
    SELECT registro, COALESCE(ano_referencia, ano_competencia) AS ano,
           COALESCE(mes_referencia, mes_competencia) AS mes, carregado_em,
           COUNT(*) AS linhas, SUM(valor_parcela) AS valor
    FROM payment_arrivals
    GROUP BY ALL
), dated AS (
    SELECT *, make_date(ano, mes, 1) AS inicio
    FROM loads WHERE ano IS NOT NULL AND mes BETWEEN 1 AND 12
), late AS (
    SELECT * FROM dated d
    WHERE EXISTS (SELECT 1 FROM dated n
                  WHERE n.registro = d.registro AND n.inicio > d.inicio
                    AND n.carregado_em < d.carregado_em AND n.inicio <= n.carregado_em)
), lookbacks AS (
    SELECT inicio, dia, MIN(n) AS n
    FROM (SELECT DISTINCT inicio, CAST(carregado_em AS DATE) AS dia FROM late) l, range(0, 2000) m(n)
    WHERE inicio >= dia - to_months(CAST(n AS INTEGER))
    GROUP BY ALL
)
SELECT registro, ano, mes, CAST(SUM(linhas) AS BIGINT) AS linhas_atrasadas,
       SUM(valor) AS valor_atrasado, MAX(n) AS meses_retroativos
FROM late JOIN lookbacks b ON b.inicio = late.inicio AND b.dia = CAST(carregado_em AS DATE)
GROUP BY registro, ano, mes
"""


def _stated_values(table: str, entity: str, measure: str) -> str:
    return f"""
    SELECT '{table}' AS tabela, CAST({entity} AS VARCHAR) AS entidade, CAST(ano AS BIGINT) AS ano,
           COUNT(DISTINCT {measure}) AS valores, CAST(MIN({measure}) AS DOUBLE) AS menor_valor,
           CAST(MAX({measure}) AS DOUBLE) AS maior_valor
    FROM {table} GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT {measure}) > 1"""


ANNUAL_CONFLICTS_SQL = " UNION ALL ".join(
    [
        _stated_values("gdp", "id_municipio", "pib"),
        _stated_values("population", "id_municipio", "populacao"),
        _stated_values("gini", "id_uf", "gini_pib"),
        _stated_values("literacy", "sigla_uf", "taxa_alfabetizacao"),
    ]
)

FEATURE_COVERAGE_SQL = f"""
WITH keys AS (
    SELECT id_municipio, ano, mes, 1 AS painel FROM ({BENEFITS_MONTHLY_SQL}) b
    UNION ALL SELECT id_municipio, ano, mes, 2 FROM ({EMPLOYMENT_MONTHLY_SQL}) e
    UNION ALL SELECT id_municipio, ano, 12, 3 FROM ({POPULATION_PANEL_SQL}) p
    UNION ALL SELECT id_municipio, ano, 12, 4 FROM ({ECONOMY_ANNUAL_SQL}) c
    UNION ALL SELECT id_municipio, ano, 12, 5 FROM ({EDUCATION_ANNUAL_SQL}) s
    UNION ALL SELECT id_municipio, ano, mes, 6 FROM ({FEATURE_TABLE_SQL}) f
)
SELECT id_municipio, ano, bool_or(mes = 12 AND painel = 1), bool_or(mes = 12 AND painel = 2),
       bool_or(painel = 3), bool_or(painel = 4), bool_or(painel = 5), bool_or(painel = 6)
FROM keys GROUP BY id_municipio, ano
"""

BENEFICIARY_TURNOVER_SQL = f"""
WITH paid AS (
    SELECT DISTINCT id_municipio, beneficiario_id, ano, mes, ano * 12 + mes AS n
    FROM ({BENEFICIARY_PAYMENTS_SQL}) b
), firsts AS (
    SELECT id_municipio, beneficiario_id, MIN(n) AS n FROM paid GROUP BY ALL
)
SELECT p.id_municipio, p.ano, p.mes, COUNT(*) AS quantidade_beneficiarios,
       COUNT(*) FILTER (WHERE p.n = f.n) AS novos,
       COUNT(*) FILTER (WHERE b.n IS NOT NULL) AS continuam,
       COUNT(*) FILTER (WHERE p.n > f.n AND b.n IS NULL) AS retornam,
       COUNT(*) FILTER (WHERE a.n IS NULL) AS saem
FROM paid p
JOIN firsts f USING (id_municipio, beneficiario_id)
LEFT JOIN paid b ON b.id_municipio = p.id_municipio AND b.beneficiario_id = p.beneficiario_id
                AND b.n = p.n - 1
LEFT JOIN paid a ON a.id_municipio = p.id_municipio AND a.beneficiario_id = p.beneficiario_id
                AND a.n = p.n + 1
GROUP BY p.id_municipio, p.ano, p.mes
"""
