"""Generator for a small synthetic market dataset with frequent edge cases and invalid data.

Timestamps range from 1970 to 2099 and fall at any hour, off the bar grid and on every window
boundary. The data includes tied prices, nulls, NaNs, duplicate rows and malformed CSV text.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from barflow.market import DAY, HOUR, MINUTE, TIMEFRAME_MINUTES, time_of_day
from barflow.schemas import RAW_COLUMNS
from tests.builders import batch, make_instrument, make_raw_rows, seconds, write_tables

SYMBOLS = ("ZIDX$N", "A_B", "007", "é +%41=x", "aaa")
UNLISTED, CLEAN, IN_UTC = "aaa", "CLEAN", "UTC"
DAYS = (
    "1970-01-01",
    "2018-11-04",
    "2019-02-16",
    "2019-02-17",
    "2024-02-13",
    "2024-02-14",
    "2024-03-10",
    "2024-03-11",
    "2024-12-31",
    "2025-01-01",
    "2025-10-20",
    "2099-12-30",
)
SESSION_BOUNDARIES = (
    0,
    time_of_day(9),
    time_of_day(9, 45),
    time_of_day(10),
    time_of_day(15, 45),
    time_of_day(16, 15),
    time_of_day(16, 30),
    time_of_day(17),
    time_of_day(18, 25),
)
INVALID_CELLS = (
    "nan",
    "abc",
    "1d",
    "inf",
    "0x10",
    "1e999",
    "1e30",
    "1.2.3",
    "٣",
    '"5"',
)
EDGE_CASE_CELLS = ("", " ", "NaN", *INVALID_CELLS)
UNUSUAL_NUMBER_FORMATS = (" 5 ", "+5", "5e0", "5.", ".5", "0.5", "12.9", "1E2")


def write_edge_case_market(data_dir: Path, seed: int) -> str:
    """Write all input tables and return the directory path."""
    generator = _MarketGenerator(seed)
    tables = generator.tables()
    approved_bars = enumerate(generator.approved_bars(), len(tables["raw_bars"]) + 1)
    tables["raw_bars"] += [{"ingest_seq": seq, **row} for seq, row in approved_bars]
    return write_tables(data_dir, **tables)


def _clock(time: float) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=time)


class _MarketGenerator(random.Random):
    def tables(self) -> dict[str, list]:
        return {
            "raw_bars": self.raw_bars(),
            "rate_batches": self.repeated([self.batch(i) for i in range(150)]),
            "bar_file_lines": self.file_lines(),
            "ticks": self.repeated([self.tick(i) for i in range(1500)]),
            "trade_log": self.repeated([self.trade(i) for i in range(600)]),
            "instruments": self.instruments(),
            "market_calendar": self.calendar(),
            "trade_setups": self.repeated([self.claim(i) for i in range(50, 650)]),
        }

    def sometimes(
        self, default: object, *alternatives: object, share: float = 0.05
    ) -> object:
        return self.choice(alternatives) if self.random() < share else default

    def repeated(self, rows: list) -> list:
        rows = rows + self.sample(rows, len(rows) // 10)
        return self.sample(rows, len(rows))

    def times(self, timeframe: str, n_days: int) -> list[int | None]:
        bar_seconds = TIMEFRAME_MINUTES.get(timeframe, 60) * MINUTE
        timestamps = []
        for day in map(seconds, self.sample(DAYS, n_days)):
            start, end = self.choice(
                [
                    (time_of_day(8), time_of_day(19)),
                    (time_of_day(9), time_of_day(13)),
                    (time_of_day(15), DAY + HOUR),
                ]
            )
            grid = range(day + start - start % bar_seconds, day + end, bar_seconds)
            timestamps += [
                self.sometimes(t, None, t + 1, t + 60)
                for t in grid
                if self.random() < 0.92
            ]
            boundaries = self.sample(SESSION_BOUNDARIES, self.randrange(3))
            timestamps += [
                max(day + boundary + self.choice([-1, 0, 1]), 0)
                for boundary in boundaries
            ]
        return timestamps + self.choices(timestamps or [None], k=len(timestamps) // 8)

    def rate(self, time: int | None, faults: float = 0.02) -> dict:
        open_price, close_price = (5000.0 + 50 * self.randint(-5, 5) for _ in range(2))
        high = max(open_price, close_price) + self.choice([0, 0, 50, 102.5])
        prices = {
            "open": open_price,
            "high": high,
            "low": min(open_price, close_price),
            "close": close_price,
        }
        bad_prices = (None, float("nan"), 0.0, -5.0, 50_000.0)
        return {
            "time": time,
            **{
                name: self.sometimes(p, *bad_prices, share=faults)
                for name, p in prices.items()
            },
            "tick_volume": self.sometimes(
                self.randint(1, 9), None, 0, -1, share=5 * faults
            ),
            "spread": self.sometimes(5, None, 0, -5, 10, 35, share=0.2),
            "real_volume": self.sometimes(
                self.randint(1, 20), None, 0, -1, share=8 * faults
            ),
        }

    def raw_bars(self) -> list:
        rows = [
            {"symbol": symbol, "timeframe": timeframe, **self.rate(time)}
            for symbol in SYMBOLS
            for timeframe in (*TIMEFRAME_MINUTES, "m5")
            for time in self.times(timeframe, self.sometimes(8, 0, 1, share=0.15))
        ]
        for symbol, tz_offset in ((CLEAN, 0), (IN_UTC, 3 * HOUR)):
            start = seconds("2024-03-11 09:00") + tz_offset
            rows += [
                {"symbol": symbol, "timeframe": timeframe, **self.rate(time, faults=0)}
                for timeframe, minutes in TIMEFRAME_MINUTES.items()
                for time in range(start, start + 9 * HOUR, minutes * MINUTE)
            ]
        rows += [
            {"symbol": "UNTIMED", "timeframe": "M15", **self.rate(None)}
            for _ in range(2)
        ]
        rows += [
            {"symbol": "TWICE", "timeframe": "M5", **self.rate(time_of_day(10))}
            for _ in range(2)
        ]
        stale_bar = {"symbol": "STUCK", "timeframe": "D1", **self.rate(0, faults=0)}
        rows += [{**stale_bar, "time": 20 * DAY * step} for step in range(6)]
        rows += [{"symbol": "MINUTES", "timeframe": "M1", **self.rate(time_of_day(10))}]
        return make_raw_rows(*self.repeated(rows))

    def approved_bars(self) -> list:
        """Generate extra bars for the clean symbol with every non-blocking data quality issue."""
        return [
            {"symbol": CLEAN, "timeframe": timeframe, **rate}
            for timeframe in ("H1", "M15", "M5")
            for rate in map(self.rate, self.times(timeframe, len(DAYS)))
            if time_of_day(9) <= (rate["time"] or 0) % DAY <= time_of_day(18, 25)
            and not (rate["high"] or 0) < (rate["low"] or 0)
        ]

    def batch(self, index: int) -> dict:
        timeframe = self.choice([*TIMEFRAME_MINUTES, "M15", "M5", "M5 "])
        rates = [
            self.sometimes(self.rate(time), None) for time in self.times(timeframe, 1)
        ]
        start = seconds("2024-01-01") + 10 * DAY * self.randrange(12)
        return batch(
            7 * index,
            self.sometimes(rates, None, None, [], share=0.5),
            symbol=self.choice([*SYMBOLS[::2], "NEW"]),
            timeframe=timeframe,
            range_start=start,
            range_end=start + 10 * DAY * self.randint(-1, 4),
        )

    def file_lines(self) -> list:
        valid_names = [
            f"{symbol}_{timeframe}.csv"
            for symbol in SYMBOLS
            for timeframe in TIMEFRAME_MINUTES
        ]
        invalid_names = [
            "notes.txt",
            "AAA_M1.csv",
            "AAA_M5.csv.bak",
            "AAA_m5.csv",
            "M5.csv",
        ]
        lines = []
        for file_name in self.sample(valid_names, len(valid_names) - 3) + invalid_names:
            first_line_no, step = self.sometimes((1, 1), (0, 1), (10, 3), share=0.2)
            lines += [
                {
                    "file_name": file_name,
                    "line_no": first_line_no + step * i,
                    "line": line,
                }
                for i, line in enumerate(self.file_text())
            ]
        return self.sample(lines, len(lines))

    def file_text(self) -> list[str]:
        expected_cols = list(RAW_COLUMNS)
        drifted_cols = self.sample([*expected_cols, "comment", "close", "comment"], 11)
        header = self.sometimes(
            expected_cols,
            drifted_cols,
            drifted_cols,
            expected_cols[1:],
            expected_cols[:-1],
            [""],
            share=0.4,
        )
        edge_case_times = self.sometimes(
            ("", "NaN", *UNUSUAL_NUMBER_FORMATS), EDGE_CASE_CELLS, share=0.15
        )
        lines = [",".join(header)]
        for time in self.times("M30", self.sometimes(2, 0, share=0.1)):
            cells = [
                self.cell(column, self.rate(time), edge_case_times) for column in header
            ]
            lines.append(
                ",".join(self.sometimes(cells, [], cells[:3], [*cells, "1", "2"]))
            )
        return lines + self.sometimes([], lines[:1], share=0.1)

    def cell(self, column: str, rate: dict, edge_case_times: tuple[str, ...]) -> str:
        value = rate.get(column, "observação")
        edge_cases = (
            edge_case_times
            if column == "time"
            else (*EDGE_CASE_CELLS, *UNUSUAL_NUMBER_FORMATS, "-0.5", "-7.9")
        )
        return self.sometimes("" if value is None else str(value), *edge_cases)

    def tick(self, seq: int) -> dict:
        time = seconds(self.choice(DAYS[6:10])) + 150 * self.randint(-30, 70)
        return {
            "seq": seq,
            "symbol": self.choice(SYMBOLS[:3]),
            "ts": self.sometimes(
                _clock(time + self.choice([0, 0, 0, 1e-6, -0.5])), None
            ),
            "price": self.sometimes(
                5.0 * self.randint(900, 1100), None, float("nan"), 0.0, -5.0
            ),
            "volume": self.sometimes(self.randint(1, 9), None, 0, share=0.3),
            "spread": self.sometimes(5, None, -5, 10, share=0.5),
        }

    def trade(self, trade_id: int) -> dict:
        entry_time = (
            seconds(self.choice(DAYS[3:9]))
            + time_of_day(9, 30)
            + 900 * self.randrange(32)
        )
        entry_time += self.choice([0, 0, 0, 0.25])
        holding_seconds = self.sometimes(
            300 * self.randrange(12), -900, DAY, 40 * DAY, 599.5, share=0.15
        )
        side, price = self.choice([1, -1]), Decimal(5000)
        pnl_points = Decimal("12.5") * self.randint(-8, 16)
        return {
            "trade_id": trade_id,
            "run_id": self.randrange(12),
            "strategy": self.choice(["fade", "Fade", "follow"]),
            "symbol": self.choice(SYMBOLS),
            "side": side,
            "contracts": self.sometimes(1, 2, 1_000_000),
            "signal_time": self.sometimes(
                _clock(entry_time - 1), None, _clock(entry_time), share=0.2
            ),
            "entry_time": _clock(entry_time),
            "exit_time": self.sometimes(_clock(entry_time + holding_seconds), None),
            "entry_price": price,
            "exit_price": self.sometimes(price + side * pnl_points, None),
            "stop_price": self.sometimes(price - side * 250, None, share=0.2),
            "target_price": self.sometimes(price + side * 300, None, share=0.2),
            "exit_reason": self.sometimes(
                "time", None, "forced", "daily_stop", share=0.3
            ),
        }

    def claim(self, trade_id: int) -> dict:
        setup = self.choice(["breakout", "pullback", "other"])
        return {
            "trade_id": trade_id,
            "setup": self.sometimes(setup, None, "", "Breakout"),
        }

    def instruments(self) -> list:
        listed_symbols = [
            symbol for symbol in (*SYMBOLS, CLEAN, IN_UTC, "NEW") if symbol != UNLISTED
        ]
        return [
            make_instrument(
                symbol,
                kind=self.sometimes("continuous", "dated", share=0.2),
                tick_size=self.choice([0.1, 2.5, 5.0]),
                point_value=Decimal(self.choice(["0.20", "0.03", "999999.99"])),
            )
            for symbol in listed_symbols
        ]

    def calendar(self) -> list:
        irregular_sessions = [
            ("holiday", None, None),
            ("late_open", 787, 1105),
            ("regular", 540, None),
        ]
        irregular_sessions += [("early_close", 540, 540), ("early_close", 540, 720)]
        base_dates = map(date.fromisoformat, DAYS[1:-1])
        calendar_dates = {
            day + timedelta(offset) for day in base_dates for offset in range(-3, 4)
        }
        columns = ("market_date", "day_kind", "open_minute", "close_minute")
        return [
            dict(
                zip(
                    columns,
                    (
                        day,
                        *self.sometimes(
                            ("regular", 540, 1105), *irregular_sessions, share=0.3
                        ),
                    ),
                )
            )
            for day in sorted(calendar_dates)
            if self.random() < 0.9
        ]
