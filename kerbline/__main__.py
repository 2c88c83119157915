"""CLI entry point. Run with `python -m kerbline`, or pass this file to spark-submit."""

import logging
import sys

from kerbline.cli import main

logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
sys.exit(main(sys.argv[1:]))
