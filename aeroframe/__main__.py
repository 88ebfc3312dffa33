from aeroframe.plans.destination_report import main

raise SystemExit(main())
