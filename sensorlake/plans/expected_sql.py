"""DuckDB SQL stating what many queries return, used to test them.

Each query's SQL lives in ``sql/<query>.sql`` beside this module and reads the stored
tables as views named after them (``sensor_messages``, ``enriched_archive``,
``aggregated_archive``, ``sites``). Queries over decoded messages are written as
``sql/<query>.msg.sql`` against a ``decoded`` relation; the shared common table
expressions in ``sql/decoded_messages.cte`` that define it are put in front of them.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    folder = resources.files("sensorlake.plans") / "sql"
    if not folder.is_dir():
        return {}
    decoded = (folder / "decoded_messages.cte").read_text()
    out = {}
    for item in folder.iterdir():
        name = item.name
        if name.endswith(".msg.sql"):
            body = item.read_text().strip()
            # A body that continues the WITH list starts with a comma.
            out[name[: -len(".msg.sql")]] = decoded.rstrip() + ("\n" if body.startswith(",") else "\n") + body
        elif name.endswith(".sql"):
            out[name[: -len(".sql")]] = item.read_text()
    return out


ORACLES: dict[str, str] = _load()
