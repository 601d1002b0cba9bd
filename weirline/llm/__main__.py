import sys

from weirline.llm.cli import main

raise SystemExit(main(sys.argv[1:]))
