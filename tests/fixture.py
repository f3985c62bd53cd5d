"""A small hand-written extract and workbook covering the edge cases.

All rows are made up for the tests.  Times are on 2024-03-01; runs are at
10:00 and 11:00.
"""

import datetime as dt

from gridwatch import schemas


def t(hms: str) -> dt.datetime:
    return dt.datetime.strptime(f"2024-03-01 {hms}", "%Y-%m-%d %H:%M:%S")


def c(hms: str) -> str:
    return f"2024-03-01 {hms}"


OCCURRENCES = [
    (1, "ALFA", "NORTE", "CIRCUITO", 100, t("08:00:00"), None, 120),
    (1, "ALFA", "NORTE", "CIRCUITO", 100, t("08:00:00"), None, 120),  # exact repeat
    (2, " alfa\t ", "NORTE", "TRAFO", 20, t("10:30:00"), "  ", 120),  # dirty key, blank close
    (3, "BETA", "SUL", "CIRCUITO", 50, t("09:00:00"), c("11:00:00"), 120),  # closes at the run
    (4, "GAMA_1", "SUL", "TRAFO", None, t("11:00:00"), None, None),  # opens at the run
    (5, "DELTA", "LESTE", "TRAFO", 10, t("09:30:00"), c("10:15:00"), 60),
    (6, "delta", "LESTE", "TRAFO", 30, t("10:45:30"), None, 60),
    (7, "SÃO JOSÉ", "OESTE", "CIRCUITO", 5, t("07:00:00"), None, 240),
    (8, "Sa\u0303o Jose\u0301", "OESTE", "CIRCUITO", 7, t("07:30:00"), c("10:20:00"), 240),  # decomposed accents
    (9, "OMEGA", "SUL", "TRAFO", 900, t("09:00:00"), None, 60),  # not critical
    (10, "ZETA", "SUL", "TRAFO", 900, t("09:00:00"), None, 60),  # not in the workbook
    (11, None, "SUL", "TRAFO", 1, t("09:00:00"), None, 60),  # NO_SET
    (12, "ALFA", "NORTE", "TRAFO", 1, t("09:00:00"), c("08:00:00"), 60),  # BAD_CLOSE_TIME
    (13, "ALFA", "NORTE", "TRAFO", 1, t("09:00:00"), "N/D", 60),  # BAD_CLOSE_TIME (junk)
    (14, "ALFA", "NORTE", "TRAFO", 1, t("09:00:00"), "2024-02-30 10:00:00", 60),  # impossible date
    (15, "BETA", "SUL", "TRAFO", 1, t("09:00:00"), None, 60),  # DUP_ID with the next row
    (15, "BETA", "SUL", "TRAFO", 2, t("09:00:00"), None, 60),
    (None, "BETA", "SUL", "TRAFO", 1, t("09:00:00"), None, 60),  # NO_ID
    (16, "BETA", "SUL", "TRAFO", 1, None, None, 60),  # NO_OPEN_TIME
]

MATRIX = [
    ("ALFA", "SIM"),
    ("alfa", " sim "),
    ("BETA", "S"),
    ("GAMA_1", "1"),
    ("DELTA", "SIM"),
    ("DELTA", "NÃO"),
    ("São José", "Sim"),
    ("SIGMA", "true"),
    ("OMEGA", "NÃO"),
    ("KAPPA", None),
    (None, "SIM"),
    ("  ", "SIM"),
]

# (conjunto, prev_open, n_open, delta, trend, ci_total, n_breached, max_service_minutes) at 11:00 vs 10:00
DELTA_AT_11 = {
    ("ALFA", 1, 2, 1, "UP", 120, 1, 180),
    ("BETA", 1, 0, -1, "CLEARED", 0, 0, None),
    ("DELTA", 1, 1, 0, "SAME", 30, 0, 14),
    ("GAMA_1", 0, 1, 1, "NEW", 0, 0, 0),
    ("SÃO JOSÉ", 2, 1, -1, "DOWN", 5, 0, 240),
}

MESSAGES_AT_11 = {
    "ALFA": "🔺 *UP* ALFA: 2 open (+1), CI 120\n- NORTE / CIRCUITO: 1 open, CI 100\n- NORTE / TRAFO: 1 open, CI 20",
    "BETA": "✅ *CLEARED* BETA: 0 open (-1), CI 0",
    "GAMA_1": "🆕 *NEW* GAMA\\_1: 1 open (+1), CI 0\n- SUL / TRAFO: 1 open, CI 0",
    "DELTA": "➖ *SAME* DELTA: 1 open (+0), CI 30\n- LESTE / TRAFO: 1 open, CI 30",
    "SÃO JOSÉ": "🔻 *DOWN* SÃO JOSÉ: 1 open (-1), CI 5\n- OESTE / CIRCUITO: 1 open, CI 5",
}


def occurrences(spark):
    return spark.createDataFrame(OCCURRENCES, schemas.RAW_OCCURRENCES)


def matrix(spark):
    return spark.createDataFrame(MATRIX, schemas.CRITICALITY)
