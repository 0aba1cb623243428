"""Fixed code lists, geography and the indicator catalogue.

The lists are written as the ranges the health ministry publishes and are
expanded by rule, so a reader can check them against the published tables.
"""

from __future__ import annotations

from dataclasses import dataclass

# Causes of death avoidable by timely care (122 three-character ICD-10 codes; ranges inclusive).
AVOIDABLE_DEATH_RANGES = (
    "A00-A05, A15-A19, A33-A37, A50-A53, A80, B05-B06, B16, B26, B50-B52, E10-E14, I10-I11, I20, I50, "
    "J00-J03, J06, J13-J15, J18, J45-J46, O00-O08, O10-O16, O20-O26, O40-O46, O60-O68, O70-O75, O85-O91, "
    "P00-P05, P07-P08, P20-P28, P35-P39"
)

# Primary-care-sensitive admissions (83 three-character ICD-10 codes; ranges inclusive).
SENSITIVE_ADMISSION_RANGES = (
    "A00-A09, A33-A37, A46, A80, B06, B16, B26, B50-B52, B54, D50, E10-E14, E40-E46, G40-G41, H66, "
    "I10-I11, I20, I50, J00-J03, J06, J13-J15, J18, J31, J41-J46, K25-K28, L01-L04, L08, N10-N13, N30, "
    "N34, N39, N70-N73, N75-N76, O23"
)

# Diabetes mellitus (5 codes).
DIABETES_RANGES = "E10-E14"


def expand_icd_ranges(ranges: str) -> list[str]:
    """Expand ``"A00-A05, B16"`` into the list of three-character codes it covers."""
    codes: list[str] = []
    for part in ranges.split(","):
        part = part.strip()
        if not part:
            continue
        first, _, last = part.partition("-")
        last = last or first
        letter = first[0]
        if last[0] != letter:
            raise ValueError(f"range {part!r} spans two letters")
        codes.extend(f"{letter}{n:02d}" for n in range(int(first[1:]), int(last[1:]) + 1))
    return codes


AVOIDABLE_DEATH_CODES = expand_icd_ranges(AVOIDABLE_DEATH_RANGES)
SENSITIVE_ADMISSION_CODES = expand_icd_ranges(SENSITIVE_ADMISSION_RANGES)
DIABETES_CODES = expand_icd_ranges(DIABETES_RANGES)

# States by the two-digit prefix of their area codes, grouped by macro-region.
REGIONS = {
    "Norte": {"11": "RO", "12": "AC", "13": "AM", "14": "RR", "15": "PA", "16": "AP", "17": "TO"},
    "Nordeste": {
        "21": "MA", "22": "PI", "23": "CE", "24": "RN", "25": "PB",
        "26": "PE", "27": "AL", "28": "SE", "29": "BA",
    },
    "Sudeste": {"31": "MG", "32": "ES", "33": "RJ", "35": "SP"},
    "Sul": {"41": "PR", "42": "SC", "43": "RS"},
    "Centro-Oeste": {"50": "MS", "51": "MT", "52": "GO", "53": "DF"},
}

STATE_OF_PREFIX = {prefix: uf for states in REGIONS.values() for prefix, uf in states.items()}
REGION_OF_STATE = {uf: region for region, states in REGIONS.items() for uf in states.values()}
# Region by the first digit of an area code.
REGION_OF_DIGIT = {"1": "Norte", "2": "Nordeste", "3": "Sudeste", "4": "Sul", "5": "Centro-Oeste"}

UNKNOWN_STATE = "??"
UNKNOWN_REGION = "Desconhecida"


@dataclass(frozen=True)
class Indicator:
    """One indicator of the index: its column, block, label and direction."""

    name: str
    block: str
    label: str
    inverted: bool = False
    percent: bool = False


OUTCOMES, ACCESS, QUALITY = "desfechos", "acesso", "qualidade"

# The fifteen indicators in catalogue order (outcomes, access, quality) with their display labels.
INDICATORS = (
    Indicator("tmi", OUTCOMES, "Taxa de Mortalidade Infantil"),
    Indicator("rmm", OUTCOMES, "Razão de Mortalidade Materna"),
    Indicator("apvp_taxa", OUTCOMES, "Anos Potenciais de Vida Perdidos"),
    Indicator("mort_prematura_dcnt", OUTCOMES, "Mortalidade Prematura por DCNT"),
    Indicator("proporcao_obitos_evitaveis", OUTCOMES, "Proporção de Óbitos Evitáveis", percent=True),
    Indicator("cobertura_esf_inv", ACCESS, "Déficit de Cobertura ESF"),
    Indicator("cobertura_acs_inv", ACCESS, "Déficit de Cobertura ACS"),
    Indicator("leitos_sus_inv", ACCESS, "Déficit de Leitos SUS", inverted=True),
    Indicator("medicos_inv", ACCESS, "Déficit de Médicos", inverted=True),
    Indicator("distancia_hospital", ACCESS, "Distância ao Hospital"),
    Indicator("taxa_icsap", QUALITY, "Internações por Causas Sensíveis à APS"),
    Indicator("taxa_cesareas_sus", QUALITY, "Taxa de Cesáreas SUS", percent=True),
    Indicator("prenatal_inadequado", QUALITY, "Pré-natal Inadequado", percent=True),
    Indicator("internacao_dm", QUALITY, "Internações por Diabetes"),
    Indicator("obitos_sem_assistencia", QUALITY, "Óbitos sem Assistência Médica", percent=True),
)

INDICATOR_NAMES = tuple(i.name for i in INDICATORS)
BLOCKS = (OUTCOMES, ACCESS, QUALITY)
BLOCK_INDICATORS = {b: tuple(i.name for i in INDICATORS if i.block == b) for b in BLOCKS}
# Composite weights of the three sub-indices.
BLOCK_WEIGHTS = {OUTCOMES: 0.40, ACCESS: 0.35, QUALITY: 0.25}
SUBINDEX_COLUMNS = {OUTCOMES: "sub_desfechos", ACCESS: "sub_acesso", QUALITY: "sub_qualidade"}

# Indicators smoothed by empirical Bayes: (rate, numerator count, denominator, multiplier).
SMOOTHED_INDICATORS = (
    ("tmi", "obitos_infantis", "nascidos_vivos", 1000.0),
    ("rmm", "obitos_maternos", "nascidos_vivos", 100000.0),
    ("apvp_taxa", "apvp", "populacao", 1000.0),
    ("taxa_icsap", "internacoes_icsap", "populacao", 10000.0),
    ("internacao_dm", "internacoes_dm", "populacao", 10000.0),
)

# Age limit for potential years of life lost.
LIFE_YEARS_LIMIT = 75
# Share of the population aged 30-69, used as the premature-chronic denominator.
ADULT_POPULATION_SHARE = 0.45

# Indicator names as the area profile page shows them, in catalogue order.
PAGE_LABELS = {
    "tmi": "Taxa de Mortalidade Infantil (‰)",
    "rmm": "Razão de Mortalidade Materna",
    "apvp_taxa": "Anos Pot. Vida Perdidos (por 1.000 hab)",
    "mort_prematura_dcnt": "Mortalidade Prematura DCNT (30–69a)",
    "proporcao_obitos_evitaveis": "Proporção de Óbitos Evitáveis",
    "cobertura_esf_inv": "Déficit Cobertura ESF",
    "cobertura_acs_inv": "Déficit Cobertura ACS",
    "leitos_sus_inv": "Leitos SUS por 1.000 hab",
    "medicos_inv": "Médicos por 1.000 hab",
    "distancia_hospital": "Distância ao Hospital (km)",
    "taxa_icsap": "Internações Sensíveis à APS (por 10.000)",
    "taxa_cesareas_sus": "Taxa de Cesáreas SUS",
    "prenatal_inadequado": "Pré-natal Inadequado",
    "internacao_dm": "Internações Diabetes (por 10.000)",
    "obitos_sem_assistencia": "Óbitos sem Assistência Médica",
}
# Block names as the profile page shows them.
PAGE_BLOCKS = {OUTCOMES: "Desfechos", ACCESS: "Acesso", QUALITY: "Qualidade"}
