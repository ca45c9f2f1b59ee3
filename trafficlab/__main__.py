import sys

from trafficlab.cli import main

sys.exit(main())
