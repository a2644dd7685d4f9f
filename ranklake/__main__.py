import sys

from ranklake.cli import main

sys.exit(main())
