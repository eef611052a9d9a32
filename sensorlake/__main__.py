import sys

from sensorlake.jobs import main

sys.exit(main())
