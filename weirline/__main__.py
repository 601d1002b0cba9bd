from weirline.cli import main

raise SystemExit(main())
