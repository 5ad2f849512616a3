import sys

from pedalstat.cli import main

sys.exit(main())
