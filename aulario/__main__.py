import sys

from aulario.cli import main

sys.exit(main())
