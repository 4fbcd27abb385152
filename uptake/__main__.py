"""``python -m uptake JOB TABLES_DIR [--out PATH]``; see ``uptake.cli``."""

import sys
from pathlib import Path

if __package__ in (None, ""):
    sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from uptake.cli import main

main()
