"""Run one named job over a folder of tables and write its result as Parquet.

    spark-submit --py-files keyhaul.zip keyhaul/__main__.py JOB FOLDER OUTPUT [--param NAME=VALUE ...]
    python -m keyhaul JOB FOLDER OUTPUT [--param NAME=VALUE ...]

Parameters are passed as ``name=value`` and parsed as integers or floats
where possible. The output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from keyhaul.plans import named
from keyhaul.session import build_session
from keyhaul.sinks.files import write_new
from keyhaul.streaming import named as streams


def jobs() -> dict:
    found = {}
    for module in (named, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="keyhaul", description="Run a keyhaul job over a folder of tables.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding <table>.parquet files")
    parser.add_argument("output", help="new folder for the job's result (Parquet)")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    params = dict(item.split("=", 1) for item in args.param)
    spark = build_session(app_name=f"keyhaul-{args.job}")
    result = available[args.job](spark, args.folder, **{k: _value(v) for k, v in params.items()})
    write_new(result, args.output)


if __name__ == "__main__":
    main()
