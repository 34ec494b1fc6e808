from lakewake.cli import main

raise SystemExit(main())
