"""Small edge-case input tables with nulls, duplicates, ties, malformed text and one hot key.

All stations, ids and API responses are synthetic and deliberately corrupted for the tests.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone

from forecourt.schemas import (
    RECORD_TEXT_FIELDS,
    SILVER_KEY,
    SNAPSHOT_DATE,
    WEEKLY_PRODUCTS_SCHEMA,
)

SNAPSHOTS = [
    date(2025, 1, 6),
    date(2025, 1, 20),
    date(2025, 2, 28),
    date(2025, 3, 3),
    date(2025, 7, 7),
    date(2025, 12, 1),
]
STATES = [
    {
        "uf": "AL",
        "regiao": "NE",
        "lat_min": -10.5,
        "lat_max": -9.0,
        "lon_min": -38.0,
        "lon_max": -35.0,
    },
    {
        "uf": "SP",
        "regiao": "SE",
        "lat_min": -25.0,
        "lat_max": -9.5,
        "lon_min": -53.0,
        "lon_max": -35.5,
    },
]

_NOON = datetime(2025, 12, 1, 12, tzinfo=timezone.utc)
_FUELS = ["GASOLINA COMUM", "ETANOL", "ÓLEO DIESEL S10", "GNV", "GNV\t", "", None]
_BRANDS = ["ALFA", "BETA", "ÔMEGA", "BANDEIRA BRANCA", "BANDEIRA BRANCA"]
_CITIES = ["SÃO JOSÉ", "SÃO JOSÉ", "SAO JOSE", "SA\u0303O\u00a0 JOSE\u0301", "MACEIÓ"]
_EDGE_CASE_POSITIONS = [
    ("-35:40:00,0", "-09:30:00,0"),
    ("09:30:00", "-35:40:00"),
    ("00:00:00", "-00:00:00"),
    ("95:00:00", "-35:40:00"),
    ("-09:30", "n:d:a"),
    ("-10:30:00", "-35:00:00"),
    (None, "-35:40:00"),
]
_TAX_IDS = [
    *(f"{11222333 + i // 3}{i % 3 + 1:04}81" for i in range(45)),
    *("11.222.333/0001-81", " 11222334000181", "1122", "N/D", "", None),
]


def build(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    silver_rows = generator.silver_rows()
    return {
        "station_products": silver_rows,
        "station_records": generator.parsed_records(),
        "bronze_lines": generator.lines(),
        "api_probes": generator.probes(),
        "api_pages": generator.pages(),
        "state_bounds": STATES,
        "weekly_products": _simulate_lost_downloads(silver_rows),
        "weekly_rounds": [
            {SNAPSHOT_DATE: day, "round_kind": "highway" if day.month == 7 else "full"}
            for day in SNAPSHOTS
        ],
    }


def _simulate_lost_downloads(silver_rows: list[dict]) -> list[dict]:
    """Return the silver rows, omitting the second snapshot and one state from the fourth."""
    return [
        {name: row.get(name) for name in WEEKLY_PRODUCTS_SCHEMA}
        for row in silver_rows
        if row[SNAPSHOT_DATE] != SNAPSHOTS[1]
        if (row["uf"], row[SNAPSHOT_DATE]) != ("AL", SNAPSHOTS[3])
    ]


class _RandomDataGenerator(random.Random):
    def mostly(self, default, *edge_cases):
        return self.choice([*edge_cases, None]) if self.random() < 0.15 else default

    def position(self) -> tuple[str, str]:
        """Return coordinates in an area about 4 km wide; a third of stations share one point."""
        if self.random() < 1 / 3:
            return "-09:30:00,000", "-35:40:00,000"
        lat_suffix, lon_suffix = (
            f"{self.randrange(2)}:{self.uniform(0, 60):06.3f}" for _ in range(2)
        )
        return f"-09:3{lat_suffix}".replace(".", ","), f"-35:4{lon_suffix}".replace(
            ".", ","
        )

    def silver_rows(self) -> list[dict]:
        rows_by_key = {}
        for i, cnpj in enumerate(_TAX_IDS):
            attributes = {
                "codigo_simp": self.choice(["1", str(i), str(i // 2)]),
                "razao_social": f"POSTO {i}",
                "endereco": f"RUA DO SOL, {self.choice([1, 10, 12, 2345])}",
                "bairro": self.choice(["CENTRO", "FAROL"]),
                "cep": self.choice(["57000000", "57000001"]),
                "uf": self.choice(["AL", "AL", "SP", "ZZ"]),
                "municipio": self.choice(_CITIES),
                "distribuidora": self.choice(_BRANDS),
                "classe_posto": self.choice(["POSTO URBANO", "POSTO RODOVIÁRIO"]),
            }
            coordinates = self.position()
            for day in self.sample([*SNAPSHOTS, None], self.randint(1, 7)):
                attributes["distribuidora"] = self.mostly(
                    attributes["distribuidora"], *_BRANDS
                )
                attributes["status_sigaf"] = self.choice(["", " ", "Interditado", "\t"])
                for fuel in self.sample(_FUELS, self.randint(1, 5)):
                    row = {
                        name: self.mostly(value, "")
                        for name, value in attributes.items()
                    }
                    row |= self.silver_details(cnpj, fuel, day, coordinates)
                    rows_by_key[tuple(row[name] for name in SILVER_KEY)] = row
        return list(rows_by_key.values())

    def silver_details(self, cnpj, fuel, day, coordinates) -> dict:
        latitude, longitude = self.mostly(coordinates, *_EDGE_CASE_POSITIONS) or (
            None,
            None,
        )
        non_finite_values = [float("nan"), float("inf")] if cnpj in _TAX_IDS[:6] else []
        return {
            "cnpj": cnpj,
            "produto_nome": fuel,
            "data_obtencao_anp": day,
            "data_vinculacao": self.mostly(date(2020, 5, 1), day),
            "tancagem_volume": self.mostly(
                self.choice([10.0, 15.0, 22.5]), 0.0, -5.0, 3e4, *non_finite_values
            ),
            "unidade_medida_tancagem": self.mostly("M³", "M3", "L", "LITROS", "KG"),
            "quantidade_bicos": self.mostly(self.randint(1, 3), 0, 2**31 - 1),
            "latitude_anp4c_original": latitude,
            "longitude_anp4c_original": longitude,
            "estimativa_acuracia_metros": self.mostly(
                self.randrange(50), -3, 2**31 - 1
            ),
            "observacao": self.mostly("", "⛽🚧 linha\nnova"),
            "ingestion_at": self.mostly(_NOON),
            "processed_at": _NOON,
        }

    def record(self) -> dict:
        """Generate a raw API record. A third of all records share the same tax id."""
        day = f"{self.choice(SNAPSHOTS[-3:]):%d/%m/%Y}"
        latitude, longitude = self.mostly(self.position(), *_EDGE_CASE_POSITIONS) or (
            None,
            None,
        )
        products = [self.mostly(self.product()) for _ in range(self.randint(1, 4))]
        return dict.fromkeys(RECORD_TEXT_FIELDS) | {
            "cnpj": (
                _TAX_IDS[0] if self.random() < 1 / 3 else self.choice(_TAX_IDS[30:])
            ),
            "razaoSocial": self.mostly(" posto são joão ", "", "a\t"),
            "cep": self.mostly("57000000", "57000-000", "57000000\n"),
            "uf": self.mostly(self.choice([" al", "SP"]), "", "zz"),
            "municipio": self.mostly(self.choice(_CITIES).lower()),
            "distribuidora": self.mostly(self.choice(_BRANDS).title(), " "),
            "dataVinculacao": self.mostly("01/05/2020", day, "31/02/2020"),
            "dataObtencao": self.mostly(day, "1/12/2025", "2025-12-01", ""),
            "latitude_ANP4C": latitude,
            "longitude_ANP4C": longitude,
            "estimativaAcuracia": self.choice(
                ["7", " 12.7", "12,5", "-3.9", "99999999999", None]
            ),
            "observacao": self.mostly("", '{"data": [1]} \\ ⛽\n'),
            "ingestion_timestamp": self.mostly(
                f"2025-12-01T{self.randint(11, 13)}:00:00", "now"
            ),
            "produtos": self.mostly(products, []),
        }

    def product(self) -> dict:
        return {
            "produto": self.mostly(self.choice(_FUELS), " etanol "),
            "tancagem": self.mostly(self.choice([10.0, 22.5]), 0.0, -5.0),
            "unidMedidaTancagem": self.mostly("m³"),
            "qtdeBicos": self.mostly(self.randint(1, 2)),
        }

    def parsed_records(self) -> list[dict]:
        def lowercase_keys(pairs: list[tuple]) -> dict:
            return {name.lower(): value for name, value in pairs}

        rows = [
            json.loads(json.dumps(self.record()), object_pairs_hook=lowercase_keys)
            | {
                "record_id": record_id,
                "ingestion_date": date(2025, 12, 2 + record_id // 50 * 4),
            }
            for record_id in range(150)
        ]
        return rows + self.sample(rows, 20)

    def lines(self) -> list[dict]:
        rows = []
        for line_id in range(200):
            type_mismatches = [
                {"cnpj": 42},
                {"produtos": "none"},
                {"produtos": [7, {"qtdeBicos": "2"}]},
            ]
            record = self.record() | (
                self.mostly({}, {"new": [True]}, *type_mismatches) or {}
            )
            line = json.dumps(record, ensure_ascii=self.random() < 0.5)
            line = (
                self.mostly(line, line[:-9], f"{line} x", f"[{line}]", "null", " \t")
                or ""
            )
            day = date(2025, 12, 29 + line_id % 3)
            rows.append({"line_id": line_id, "ingestion_date": day, "raw_line": line})
        return rows

    def answer(self, pagination) -> dict:
        data = [self.mostly(self.record(), "text") for _ in range(self.randint(0, 4))]
        body = json.dumps(
            {"data": self.mostly(data, {}), "searchPageFilter": pagination}
        )
        return {
            "http_status": self.mostly(200, 204, 503),
            "body": self.mostly(body, body[:-1], f"{body}]", "<html>"),
        }

    def probes(self) -> list[dict]:
        page_filters = [
            {"totalPagina": 4, "totalRegistro": 5},
            {"totalPagina": 0, "totalRegistro": 7, "tamanhoPagina": 2},
            {"totalPagina": "3", "totalRegistro": 3},
            {"totalPagina": -1},
            {},
            None,
        ]
        return [
            {
                "run_id": run_id,
                "uf": "AL" if run_id % 2 else "SP",
                "started_at": _run_start_time(run_id),
            }
            | self.answer(page_filters[run_id % len(page_filters)])
            for run_id in range(14)
        ]

    def pages(self) -> list[dict]:
        rows = []
        for response_id in range(120):
            run_id = 0 if self.random() < 1 / 3 else self.randrange(16)
            delay = timedelta(seconds=self.choice([-1, 0, 61.5, 300, 301, 90_000]))
            request = {
                "run_id": run_id,
                "uf": "AL" if run_id % 2 else "SP",
                "page_no": self.randint(0, 5),
            }
            metadata = {
                "response_id": response_id,
                "fetched_at": _run_start_time(run_id) + delay,
            }
            rows.append(request | metadata | self.answer({}))
        return rows + self.sample(rows, 15)


def _run_start_time(run_id: int) -> datetime:
    return datetime(2026, 1, 5, 23, 54, tzinfo=timezone.utc) + timedelta(minutes=run_id)
