"""Run one job from the shell: ``python -m questlog <job> <data_dir> [rows]``."""

from __future__ import annotations

import sys

from questlog.registry import jobs, run
from questlog.session import build_session


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[0] not in jobs():
        print("usage: python -m questlog <job> <data_dir> [rows]\njobs: " + ", ".join(sorted(jobs())))
        return 2
    spark = build_session(master=None)
    run(spark, argv[0], argv[1]).show(int(argv[2]) if len(argv) > 2 else 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
