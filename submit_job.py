"""Entry file for spark-submit: ``spark-submit submit_job.py QUERY INPUT_ROOT OUTPUT_DIR``."""

import sys

from linkgraph.cli import main

if __name__ == "__main__":
    sys.exit(main())
