from auditweir.cli import main

main()
