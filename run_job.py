"""Script for ``spark-submit``: runs one job of the library, see ``trafficlab.cli``."""

import sys

from trafficlab.cli import main

if __name__ == "__main__":
    sys.exit(main())
