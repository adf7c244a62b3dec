import sys

from closingbell.cli import main

sys.exit(main())
