"""Column lists, codebooks and defaults of the yearly education studies.

Every job takes these as arguments; this module only holds the values the
studies use by default, so a different city, year range or flag list is an
argument away.
"""

from __future__ import annotations

# Municipality studied by default (IBGE code and official name).
CITY_CODE = 2611606
CITY_NAME = "Recife"

# Years each dataset is requested for.
CENSUS_YEARS = (2014, 2015, 2016, 2017, 2018)
CLASS_YEARS = (2015, 2016, 2017, 2018)
ASSESSMENT_EDITIONS = (2011, 2013, 2015, 2017)
ASSESSMENT_YEARS = (2011, 2013, 2015, 2017)
EXAM_YEARS = (2015, 2016, 2017, 2018)

# The 17 school-census facility flags, in census column order.
CENSUS_FLAGS = (
    "IN_LOCAL_FUNC_UNID_PRISIONAL",
    "IN_LOCAL_FUNC_PRISIONAL_SOCIO",
    "IN_AGUA_FILTRADA",
    "IN_AGUA_INEXISTENTE",
    "IN_ENERGIA_INEXISTENTE",
    "IN_ESGOTO_INEXISTENTE",
    "IN_LIXO_RECICLA",
    "IN_LABORATORIO_CIENCIAS",
    "IN_LABORATORIO_INFORMATICA",
    "IN_QUADRA_ESPORTES",
    "IN_BIBLIOTECA_SALA_LEITURA",
    "IN_BANHEIRO_DENTRO_PREDIO",
    "IN_BANHEIRO_CHUVEIRO",
    "IN_AREA_VERDE",
    "IN_COMPUTADOR",
    "IN_INTERNET",
    "IN_ALIMENTACAO",
)

# The 8 flags summed into the facility index (cont_infra).
INDEX_FLAGS = (
    "IN_ALIMENTACAO",
    "IN_AREA_VERDE",
    "IN_BIBLIOTECA_SALA_LEITURA",
    "IN_COMPUTADOR",
    "IN_INTERNET",
    "IN_LABORATORIO_CIENCIAS",
    "IN_LABORATORIO_INFORMATICA",
    "IN_QUADRA_ESPORTES",
)

# The 15 raw flags of the city facility report, in report order.
REPORT_FLAGS = (
    "IN_AGUA_FILTRADA",
    "IN_AGUA_INEXISTENTE",
    "IN_ENERGIA_INEXISTENTE",
    "IN_ESGOTO_INEXISTENTE",
    "IN_LIXO_RECICLA",
    "IN_LABORATORIO_CIENCIAS",
    "IN_LABORATORIO_INFORMATICA",
    "IN_QUADRA_ESPORTES",
    "IN_BIBLIOTECA_SALA_LEITURA",
    "IN_BANHEIRO_DENTRO_PREDIO",
    "IN_BANHEIRO_CHUVEIRO",
    "IN_AREA_VERDE",
    "IN_COMPUTADOR",
    "IN_INTERNET",
    "IN_ALIMENTACAO",
)

# Derived indicators: any index facility, and an index of exactly this value.
ANY_FACILITY = "MINIMO1_INFRA"
EXACT_FACILITIES = "TODOS_INFRA"
EXACT_FACILITIES_K = 5
REPORT_INDICATORS = REPORT_FLAGS + (ANY_FACILITY, EXACT_FACILITIES)

# School census columns staged for the city (23 used columns).
SCHOOL_COLUMNS = (
    "CO_ENTIDADE",
    "NO_ENTIDADE",
    "DT_ANO_LETIVO_INICIO",
    "CO_MUNICIPIO",
    "TP_LOCALIZACAO",
    "TP_DEPENDENCIA",
) + CENSUS_FLAGS

# Class census columns staged for the city.
CLASS_COLUMNS = (
    "ID_TURMA",
    "NO_TURMA",
    "NU_ANO_CENSO",
    "CO_MUNICIPIO",
    "CO_UF",
    "TP_DEPENDENCIA",
    "NU_DURACAO_TURMA",
)

# Student assessment columns staged for the city.
STUDENT_COLUMNS = (
    "ID_MUNICIPIO",
    "ID_AREA",
    "ID_ESCOLA",
    "ID_DEPENDENCIA_ADM",
    "ID_LOCALIZACAO",
    "ID_TURMA",
    "ID_TURNO",
    "ID_SERIE",
    "ID_ALUNO",
    "PROFICIENCIA_MT",
)

# The five exam scores and their subject labels.
SCORE_COLUMNS = (
    "NU_NOTA_CN",
    "NU_NOTA_CH",
    "NU_NOTA_LC",
    "NU_NOTA_MT",
    "NU_NOTA_REDACAO",
)
SUBJECT_LABELS = {
    "NU_NOTA_CN": "Ciências da Natureza",
    "NU_NOTA_CH": "Ciências Humanas",
    "NU_NOTA_LC": "Linguagens e Códigos",
    "NU_NOTA_MT": "Matemática",
    "NU_NOTA_REDACAO": "Redação",
}
ANSWER_COLUMNS = (
    "TX_RESPOSTAS_CN",
    "TX_RESPOSTAS_CH",
    "TX_RESPOSTAS_LC",
    "TX_RESPOSTAS_MT",
)
PRESENCE_COLUMNS = (
    "TP_PRESENCA_CN",
    "TP_PRESENCA_CH",
    "TP_PRESENCA_LC",
    "TP_PRESENCA_MT",
)

# The fourteen exam columns kept in a city extract.
EXAM_COLUMNS = (
    "NU_ANO",
    "NU_IDADE",
    "TP_SEXO",
    "TP_COR_RACA",
    "CO_ESCOLA",
) + SCORE_COLUMNS + ANSWER_COLUMNS

# Codebooks: race/colour codes 1-5 and sex codes to their labels.
RACE_LABELS = {1: "Branca", 2: "Preta", 3: "Parda", 4: "Amarela", 5: "Indígena"}
SEX_LABELS = {"F": "Feminino", "M": "Masculino"}
# Race codes left out of the comparisons (0 not declared, 6 no data).
RACE_EXCLUDED = (0, 6)

# Age cohort and the young/adult cut.
AGE_MIN, AGE_MAX, YOUTH_MAX_AGE = 15, 59, 29
YOUNG_LABEL, ADULT_LABEL = "Jovem", "Adulto"

# Regression features (school facilities) and target.
REGRESSION_FEATURES = (
    "IN_AGUA_FILTRADA",
    "IN_AGUA_INEXISTENTE",
    "IN_LABORATORIO_INFORMATICA",
    "IN_QUADRA_ESPORTES",
    "IN_BIBLIOTECA_SALA_LEITURA",
    "IN_INTERNET",
)
REGRESSION_TARGET = "PROFICIENCIA_MT"
# Hold-out rule: md5 of '<seed>:<student id>', first 8 hex digits below this.
SPLIT_SEED = 101
SPLIT_THRESHOLD = "1999999a"

# Axis limits of the charts built from these tables.
INDICATOR_AXIS = (0.0, 90.0)
SUBJECT_CHART_AXIS = (0.0, 800.0)
YEAR_CHART_AXIS = (400.0, 700.0)
RACE_SEX_CHART_AXIS = (0.0, 800.0)
