"""Small synthetic test tables with ties, duplicates and malformed values."""

from __future__ import annotations

import csv
import io
import random
import unicodedata
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pitlake.entities import ENTITIES, ORDENS

EDGE_CASE_TEXT = [
    *(
        None,
        "",
        "   ",
        " padded ",
        "tab\t",
        "\N{NO-BREAK SPACE}x",
        "a,b",
        'say "hi"',
        '"',
        '""',
    ),
    *("back\\slash\\", '\\"', "#first", "null"),
    *("\N{WRENCH}", "\N{FULLWIDTH LATIN CAPITAL LETTER A}"),
    *("two\nlines", "d'oeste-MIRIM  do sul"),
]
EDGE_CASE_NUMBERS = [
    *(None, "", "0", "-0.0", "-250.00", "1.005", "0.005", "-0.005", "2.675"),
    *(".5", "5.", "+7", "1.25E+02", "\t12 "),
    *(
        "12,50",
        "R$ 9.00",
        "NaN",
        "Infinity",
        "1e999",
        "12d",
        "0x10",
        "1_0",
        "2000000451873",
    ),
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "2024",
        "2024-3",
        "2024-3-7",
        " 2024-03-07\t",
        "2024-03-07T10:00",
        "2024-03-07 x",
    ),
    *("2024-02-30", "07/03/2024", "20240307"),
    *("20240-01-01", "+2024-01-01", "0000-01-01", "2024-03-07x"),
]
STATUSES = [
    *["Concluído"] * 12,
    *["Em andamento", "Aguardando peça", "Cancelado"] * 3,
    *(" Concluído ", "CONCLUÍDO", "Concluído\t", "Não concluído", None, "  "),
    unicodedata.normalize("NFD", "Concluído"),
]


class Shop:
    """Generates skewed rows where one hot key per key column covers about a third of the table."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, *common_values: object, odd: list = EDGE_CASE_TEXT) -> str | None:
        value = self.random.choice(odd if self.random.random() < 0.1 else common_values)
        return None if value is None else str(value)

    def key(self, prefix: str, cardinality: int) -> str | None:
        is_hot_key = self.random.random() < 1 / 3
        return self.pick(
            f"{prefix}{0 if is_hot_key else self.random.randrange(cardinality)}"
        )

    def day(self) -> date:
        offset_days = self.random.choice([0, 60, 330, 500, 610])
        return date(2024, 1, 1) + timedelta(offset_days + self.steps(40))

    def steps(self, upper_bound: int) -> int:
        return self.random.randrange(upper_bound)

    def clientes(self) -> list:
        return [
            self.pick(f"C{self.steps(60)}"),
            self.pick("ana lúcia", " Bento ", "Caio"),
            *(self.pick(f"{self.steps(90)}") for _ in range(2)),
            self.pick(f"m{self.steps(90)}@shop.example"),
            self.pick("são tomé", "SÃO TOMÉ ", "Sao Tome"),
            self.pick("qa", " XU"),
            self.pick("Make"),
            self.pick("One", "Two"),
            self.pick(
                1989, 1990, "2010.7", 2014, 2020, "2025.9", 2026, odd=EDGE_CASE_NUMBERS
            ),
            self.pick("ZZA1B23"),
            self.pick(self.day(), "1500-01-01", "9999-12-31", odd=EDGE_CASE_DATES),
        ]

    def pecas(self) -> list:
        return [
            self.pick(f"P{self.steps(20)}"),
            self.pick("Anel"),
            self.pick("Freio", " Freio", "Motor"),
            self.pick("F1", "F2"),
            self.pick("8", "1.60", "19.999", "40", odd=EDGE_CASE_NUMBERS),
            self.pick("40", "40.002", "100.01", "8.0004", odd=EDGE_CASE_NUMBERS),
            self.pick(0, 1, -2, "3.9", 2147483647, odd=EDGE_CASE_NUMBERS),
        ]

    def ordens(self, num_keys: int = 3000) -> list:
        entry_date = self.day()
        return [
            self.key("O", num_keys),
            self.key("C", 70),
            self.pick("Zefirão Quintalvo", "Ana", "Bia", "ANA"),
            self.pick("Freio", " Freio", "Motor", "Óleo", "Pneu, aro"),
            self.pick(
                "100",
                "100",
                "100.10",
                "300.30",
                "33.333",
                "1000",
                "10",
                odd=EDGE_CASE_NUMBERS,
            ),
            self.key("P", 24),
            self.pick("0", "50.005", "20", "-100", odd=EDGE_CASE_NUMBERS),
            self.pick(entry_date, odd=EDGE_CASE_DATES),
            self.pick(
                entry_date + timedelta(self.steps(8) - 1),
                odd=[*EDGE_CASE_DATES, "2099-12-31"],
            ),
            self.random.choice(STATUSES),
            self.pick(
                "Pix", "Pix ", "PIX", "Dinheiro", "Cartão débito", "Cartão crédito"
            ),
        ]

    def estoque(self) -> list:
        return [
            self.key("M", 900),
            self.key("P", 24),
            self.pick("Entrada", " Entrada", "Saída", "Saída ", "Saída", "SAÍDA"),
            self.pick(
                1, 2, 3, "4.9", 0, odd=[*EDGE_CASE_NUMBERS, 2147483647, 2147483648]
            ),
            self.pick("F1", "F1", "F2"),
            self.pick(self.day(), odd=EDGE_CASE_DATES),
            self.pick("Ana"),
        ]

    def messages(self, count: int) -> list[list]:
        """Generate order messages on 12-hour boundaries to produce ties and exact three-day gaps."""
        start = datetime(2026, 1, 20)
        rows = [
            [
                message_id,
                start + timedelta(hours=12 * self.steps(50)),
                *self.ordens(120),
            ]
            for message_id in range(count)
        ]
        return rows + self.random.choices(rows, k=count // 5) + [rows[0]] * (count // 2)

    def files(self, count: int) -> list[list]:
        files = []
        for file_index in range(count):
            entity = self.random.choice([*ENTITIES, ORDENS, ORDENS, ORDENS])
            generate_row = (
                (lambda: self.ordens(60))
                if entity is ORDENS
                else getattr(self, entity.name)
            )
            lines = [
                self._line(generate_row(), entity.header) for _ in range(self.steps(25))
            ]
            header = entity.header
            invalid_headers = [
                header.replace(",", ";"),
                header + ",obs",
                header.upper(),
                "",
            ]
            text = self.pick("\n", odd=["\r\n"]).join(
                [self.pick(entity.header, odd=invalid_headers), *lines]
            )
            text = self.pick("", odd=["\N{BYTE ORDER MARK}"]) + text
            text += self.random.choice(["", "\n"])
            folder = self.pick(f"{entity.name}/", odd=["other/", "ordens"])
            for copy_index in range(self.random.choice([1, 1, 1, 3])):
                received_at = datetime(2025, 1, 1 + self.steps(2))
                content = self.pick(text, odd=[None, ""])
                files.append(
                    [f"{folder}{file_index}-{copy_index}.csv", received_at, content]
                )
        return files

    def _line(self, values: list, header: str) -> str:
        values = [(value or "").replace("\n", " ") for value in values]
        buffer = io.StringIO()
        fields = self.random.choice([values] * 8 + [values[:-2], [*values, "x"]])
        csv.writer(buffer, lineterminator="").writerow(fields)
        return self.pick(buffer.getvalue(), odd=["", "  ", header])


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[list]]:
    generator = Shop(seed)
    row_counts = {"clientes": 110, "pecas": 36, "ordens": 2400, "estoque": 900}
    tables = {
        name: [getattr(generator, name)() for _ in range(count)]
        for name, count in row_counts.items()
    }
    for rows in tables.values():
        rows += generator.random.choices(rows, k=len(rows) // 10) + [
            [None] * len(rows[0])
        ]
    return tables | {
        "ordens_envios": generator.messages(600),
        "arquivos": generator.files(50),
    }


def write_tables(output_dir: Path, **tables: list) -> str:
    """Write all six tables as Parquet. Tables that are not provided are written empty."""
    table_fields = {
        entity.name: [(name, pa.string()) for name in entity.columns]
        for entity in ENTITIES
    }
    timestamp_type = pa.timestamp("us")
    version_fields = [("envio_id", pa.int64()), ("enviado_em", timestamp_type)]
    table_fields["ordens_envios"] = [*version_fields, *table_fields["ordens"]]
    string_type = pa.string()
    table_fields["arquivos"] = [
        ("caminho", string_type),
        ("recebido_em", timestamp_type),
        ("conteudo", string_type),
    ]
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, fields in table_fields.items():
        schema = pa.schema(fields)
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
