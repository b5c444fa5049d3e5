import sys

from tripstar.cli import main

sys.exit(main())
