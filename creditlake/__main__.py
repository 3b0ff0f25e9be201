import sys

from creditlake.cli import main

sys.exit(main())
