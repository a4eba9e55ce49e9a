import sys

from stumpline.cli import main

sys.exit(main())
