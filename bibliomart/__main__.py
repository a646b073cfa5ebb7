import sys

from bibliomart.cli import main

sys.exit(main())
