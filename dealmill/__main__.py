import sys

from dealmill.cli import main

sys.exit(main())
